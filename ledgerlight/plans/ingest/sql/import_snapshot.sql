-- uses: file_outcomes
SELECT * EXCLUDE (snapshot) FROM file_outcomes WHERE snapshot = 'data_20221126'

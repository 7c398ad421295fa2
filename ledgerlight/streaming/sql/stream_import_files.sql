-- uses: file_outcomes
SELECT * FROM file_outcomes

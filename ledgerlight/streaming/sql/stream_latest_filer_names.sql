-- uses: latest_filer_names
SELECT * FROM latest_filer_names

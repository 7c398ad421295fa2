-- uses: overview_pages
SELECT * EXCLUDE (page) FROM overview_pages WHERE page = 'latest'

-- uses: single_steps
SELECT yymmdd, id, no_links AS mess FROM single_steps

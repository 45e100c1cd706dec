-- uses: single_steps
SELECT yymmdd, id, no_tabs AS mess FROM single_steps

-- uses: single_steps
SELECT yymmdd, id, single_dots AS mess FROM single_steps

-- uses: single_steps
SELECT yymmdd, id, no_markup AS mess FROM single_steps

-- uses: single_steps
SELECT yymmdd, id, no_markers AS mess FROM single_steps

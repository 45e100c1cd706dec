-- uses: single_steps
SELECT yymmdd, id, alphanumeric AS mess FROM single_steps

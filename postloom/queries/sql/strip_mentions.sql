-- uses: single_steps
SELECT yymmdd, id, no_mentions AS mess FROM single_steps

-- uses: single_steps
SELECT yymmdd, id, no_hashtags AS mess FROM single_steps

-- uses: single_steps
SELECT yymmdd, id, single_spaces AS mess FROM single_steps

-- uses: single_steps
SELECT DISTINCT * FROM single_steps

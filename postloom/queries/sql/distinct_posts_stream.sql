-- uses: dated_raw
SELECT DISTINCT * EXCLUDE (status_id, delay_micros) FROM dated_raw
WHERE delay_micros BETWEEN 0 AND 86400000000

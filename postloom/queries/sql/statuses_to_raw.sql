-- uses: new_raw
SELECT * EXCLUDE (status_id, delay_micros) FROM new_raw

-- uses: dated_raw
WITH timely AS (
    SELECT *, (floor(epoch(ts) / 86400) * 86400 + 90000)::BIGINT * 1000000 AS deadline FROM dated_raw
    WHERE delay_micros >= 0 AND epoch_us(ts) + delay_micros < deadline
)
SELECT * FROM timely WHERE deadline <= (SELECT max(epoch_us(ts)) FROM timely)

-- uses: dated_raw
WITH paused AS (
    SELECT *, epoch(ts) - lag(epoch(ts)) OVER (PARTITION BY name ORDER BY ts) > 1800 AS starts
    FROM dated_raw WHERE name IS NOT NULL AND delay_micros BETWEEN 0 AND 3600000000
), numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY name ORDER BY ts) AS number FROM paused
)
SELECT name, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n_rows, sum(rtcnt)::BIGINT AS rtcnt
FROM numbered GROUP BY name, number

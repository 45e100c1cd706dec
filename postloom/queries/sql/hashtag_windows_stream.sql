-- uses: new_tag_uses
SELECT window_start, tag, count(DISTINCT id) AS cnt, sum(rtcnt)::BIGINT AS rtcnt
FROM (
    SELECT *, to_timestamp((floor(epoch(ts) / 900) - unnest([0, 1, 2, 3])) * 900) AS window_start
    FROM new_tag_uses WHERE delay_micros BETWEEN 0 AND 3600000000
) GROUP BY ALL

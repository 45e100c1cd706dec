SELECT yymmdd, name, count(DISTINCT id) AS cnt, string_agg(DISTINCT id, ',' ORDER BY id) AS id,
    sum(rtcnt)::BIGINT AS rtcnt
FROM raw_posts GROUP BY yymmdd, name

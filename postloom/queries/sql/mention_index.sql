SELECT yymmdd, account, count(DISTINCT id) AS cnt, string_agg(DISTINCT id, ',' ORDER BY id) AS id,
    sum(rtcnt)::BIGINT AS rtcnt
FROM (SELECT *, lower(unnest(regexp_extract_all(mess, '@([A-Za-z0-9_]+)', 1))) AS account FROM raw_posts)
GROUP BY yymmdd, account

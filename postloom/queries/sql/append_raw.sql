-- uses: new_raw
SELECT yymmdd, count(*) FILTER (NOT added) AS rows_before, count(*) FILTER (added) AS rows_added,
    count(*) AS rows_after, count(DISTINCT id) AS posts_after, sum(rtcnt)::BIGINT AS rtcnt
FROM (
    SELECT yymmdd, id, rtcnt, false AS added FROM raw_posts
    UNION ALL
    SELECT yymmdd, id, rtcnt, true FROM new_raw
) GROUP BY yymmdd

-- uses: any_language_raw
SELECT lang, yymmdd, count(*) AS n_rows, count(DISTINCT id) AS n_posts,
    count(DISTINCT name) AS n_authors, sum(rtcnt)::BIGINT AS rtcnt
FROM any_language_raw GROUP BY ALL

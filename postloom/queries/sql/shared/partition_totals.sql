-- uses: published
SELECT table_name, yymmdd, count(term) AS n_rows, sum(rtcnt)::BIGINT AS rtcnt
FROM (
    SELECT DISTINCT yymmdd,
        unnest(['sentences', 'word_index', 'pattern_index', 'hashtag_index']) AS table_name
    FROM raw_posts
) LEFT JOIN published USING (table_name, yymmdd)
GROUP BY ALL

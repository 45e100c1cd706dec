-- uses: tracked, posts
WITH calendar AS (
    SELECT strftime(unnest(generate_series(
        strptime(min(yymmdd), '%Y%m%d'), strptime(max(yymmdd), '%Y%m%d'), INTERVAL 1 DAY
    )), '%Y%m%d') AS yymmdd FROM posts
), counted AS (
    SELECT term, yymmdd, count(*) FILTER (contains(lower(mess), term)) AS cnt, count(id) AS n
    FROM (SELECT yymmdd, unnest((SELECT list(term) FROM tracked)) AS term FROM calendar)
    LEFT JOIN posts USING (yymmdd) GROUP BY ALL
)
SELECT term, yymmdd, cnt, cnt / nullif(n, 0) AS share,
    (sum(cnt) OVER (PARTITION BY term ORDER BY yymmdd ROWS 6 PRECEDING))::BIGINT AS cnt_7d
FROM counted

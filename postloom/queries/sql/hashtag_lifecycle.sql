-- uses: post_tags
WITH days AS (
    SELECT tag, yymmdd, count(*) AS n, first(name ORDER BY "time" NULLS LAST, id) AS author,
        strptime(yymmdd, '%Y%m%d')::DATE - row_number() OVER (PARTITION BY tag ORDER BY yymmdd)::INT AS run
    FROM post_tags GROUP BY tag, yymmdd
)
SELECT tag, sum(n)::BIGINT AS cnt, min(yymmdd) AS first_day, max(yymmdd) AS last_day,
    count(*)::INT AS n_days, first(yymmdd ORDER BY n DESC, yymmdd) AS peak_day, max(n) AS peak_cnt,
    max(run_length)::INT AS longest_run, first(author ORDER BY yymmdd) AS first_author
FROM (SELECT *, count(*) OVER (PARTITION BY tag, run) AS run_length FROM days) GROUP BY tag

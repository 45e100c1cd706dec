-- uses: post_tags
SELECT lower(tag) AS folded, count(DISTINCT tag) AS n_spellings, count(DISTINCT (yymmdd, id)) AS cnt,
    first(tag ORDER BY n DESC, tag) AS usual, max(n) AS usual_cnt
FROM (SELECT *, count(*) OVER (PARTITION BY tag) AS n FROM post_tags) GROUP BY 1

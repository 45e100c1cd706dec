-- uses: post_tags
WITH placed AS (
    SELECT yymmdd, id, translate(place, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS country,
        count(*) OVER () AS n, count(*) OVER (PARTITION BY country) AS c
    FROM posts WHERE place IS NOT NULL
)
SELECT country, row_number() OVER (PARTITION BY country ORDER BY count(*) DESC, tag)::INT AS rank,
    tag, count(*) AS cnt, count(*) * n / (c * sum(count(*)) OVER (PARTITION BY tag)) AS lift
FROM placed JOIN post_tags USING (yymmdd, id) GROUP BY country, tag, n, c QUALIFY rank <= 10

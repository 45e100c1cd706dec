-- uses: post_tags
WITH sized AS (SELECT yymmdd, id, tag, count(*) OVER (PARTITION BY tag) AS n FROM post_tags)
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS cnt, a.n AS cnt_a, b.n AS cnt_b
FROM sized a JOIN sized b USING (yymmdd, id)
WHERE a.tag < b.tag GROUP BY ALL HAVING count(*) >= 2

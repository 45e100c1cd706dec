-- uses: post_tags
SELECT yymmdd, tag, id, name, mess, count(*) OVER entry / least(count(*) OVER entry, 5) AS weight
FROM post_tags WINDOW entry AS (PARTITION BY yymmdd, tag)
QUALIFY row_number() OVER (entry ORDER BY id) <= 5

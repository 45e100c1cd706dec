-- uses: post_tags, post_words
WITH together AS (
    SELECT tag, word, t, w, count(*) AS cnt, (SELECT count(*) FROM posts) AS n
    FROM (SELECT yymmdd, id, tag, count(*) OVER (PARTITION BY tag) AS t FROM post_tags)
    JOIN (SELECT *, count(*) OVER (PARTITION BY word) AS w FROM post_words) USING (yymmdd, id)
    GROUP BY tag, word, t, w
)
SELECT tag, row_number() OVER (PARTITION BY tag ORDER BY cnt / w DESC, cnt DESC, word)::INT AS rank,
    word, cnt, cnt * n / (t * w) AS lift
FROM together WHERE cnt >= 3 AND cnt * n > t * w QUALIFY rank <= 10

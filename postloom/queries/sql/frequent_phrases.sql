-- uses: places, posts
WITH threshold AS (
    SELECT greatest(5, (count(*) + 1999) // 2000) AS least_posts FROM posts
), starts AS (
    SELECT * FROM places WHERE next2 IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY word, next1, next2) >= (FROM threshold)
), frequent AS (
    SELECT words[word_nr : stop] AS words, count(DISTINCT (yymmdd, id)) AS cnt
    FROM (SELECT *, unnest(generate_series(word_nr + 2, len(words))) AS stop FROM starts)
    GROUP BY 1 HAVING cnt >= (FROM threshold)
)
SELECT array_to_string(words, ' ') AS phrase, len(words)::INT AS n_words, cnt
FROM frequent ANTI JOIN (SELECT unnest([words[2:], words[:-2]]) AS words, cnt FROM frequent) USING (words, cnt)

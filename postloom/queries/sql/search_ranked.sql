-- uses: word_candidates, post_words
WITH measured AS (
    SELECT *, sum(uses) OVER (PARTITION BY yymmdd, id) AS l, count(*) OVER (PARTITION BY word) AS d,
        count(DISTINCT (yymmdd, id)) OVER () AS n, sum(uses) OVER () AS all_uses
    FROM post_words
), scored AS (
    SELECT search_id, yymmdd, id, sum(
        ln(1 + (n - d + 0.5) / (d + 0.5)) * 2.2 * uses / (uses + 1.2 * (0.25 + 0.75 * l / (all_uses / n)))
    ) AS score
    FROM word_candidates JOIN measured USING (yymmdd, id)
    WHERE list_contains(wanted, word) GROUP BY ALL
)
SELECT search_id,
    row_number() OVER (PARTITION BY search_id ORDER BY round(score, 9) DESC, yymmdd, id)::INT AS rank,
    yymmdd, id, score
FROM scored QUALIFY rank <= 10

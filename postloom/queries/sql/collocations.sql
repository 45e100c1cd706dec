-- uses: places
SELECT first, second, uses, uses * sum(uses) OVER ()
    / (sum(uses) OVER (PARTITION BY first) * sum(uses) OVER (PARTITION BY second)) AS lift
FROM (
    SELECT word AS first, next1 AS second, count(DISTINCT (yymmdd, id, sentence_nr, word_nr)) AS uses
    FROM places WHERE next1 IS NOT NULL GROUP BY ALL
) QUALIFY uses >= 5

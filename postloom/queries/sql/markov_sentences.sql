-- uses: chain, places
WITH RECURSIVE walks AS (
    SELECT [word, next1] AS words, 1::DOUBLE AS probability FROM places
    WHERE word_nr = 1 AND next1 IS NOT NULL GROUP BY word, next1 HAVING count(DISTINCT (yymmdd, id)) >= 5
    UNION ALL
    SELECT list_append(words, chain.last), walks.probability * chain.probability
    FROM walks JOIN chain ON chain.first = words[-2] AND chain.second = words[-1]
    WHERE rank = 1 AND len(words) < 20
)
SELECT words[1] AS first, words[2] AS second, array_to_string(words, ' ') AS sentence,
    len(words)::INT AS n_words, probability
FROM walks QUALIFY len(words) = max(len(words)) OVER (PARTITION BY words[:2])

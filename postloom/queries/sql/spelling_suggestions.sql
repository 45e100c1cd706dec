-- uses: word_entries
WITH used AS (
    SELECT word, adj OR adv OR verb OR noun AS known, sum(cnt)::BIGINT AS cnt FROM word_entries GROUP BY ALL
)
SELECT u.word, u.cnt, count(k.word) AS n_candidates,
    first(k.word ORDER BY k.cnt DESC, k.word) AS suggestion, max(k.cnt) AS suggestion_cnt
FROM (FROM used WHERE NOT known) u LEFT JOIN (FROM used WHERE known) k
    ON if(abs(length(u.word) - length(k.word)) <= 1, levenshtein(u.word, k.word) = 1, false)
GROUP BY u.word, u.cnt

-- uses: pattern_entries
SELECT *, cnt / sum(cnt) OVER (PARTITION BY first, second) AS probability,
    row_number() OVER (PARTITION BY first, second ORDER BY cnt DESC, last)::INT AS rank
FROM (SELECT first, second, last, sum(cnt)::BIGINT AS cnt FROM pattern_entries GROUP BY ALL)

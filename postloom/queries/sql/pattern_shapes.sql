-- uses: pattern_entries
WITH classes AS (
    SELECT word, string_agg(pos, '+' ORDER BY list_position(['adj', 'adv', 'verb', 'noun'], pos)) AS label
    FROM (SELECT DISTINCT * FROM lexicon) GROUP BY word
), totals AS (
    SELECT first, second, last, sum(cnt) AS total, sum(rtcnt) AS rtcnt FROM pattern_entries GROUP BY ALL
)
SELECT coalesce(a.label, 'unknown') AS first_pos, coalesce(b.label, 'unknown') AS second_pos,
    coalesce(c.label, 'unknown') AS last_pos, count(*) AS n_patterns, sum(total)::BIGINT AS cnt,
    sum(rtcnt)::BIGINT AS rtcnt,
    min({rarity: -total, text: concat_ws(' ', t.first, t.second, t.last)}).text AS example
FROM totals t
LEFT JOIN classes a ON a.word = t.first
LEFT JOIN classes b ON b.word = t.second
LEFT JOIN classes c ON c.word = t.last
GROUP BY 1, 2, 3

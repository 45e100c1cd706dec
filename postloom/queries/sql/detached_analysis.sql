-- uses: deliveries=feed_deliveries, source_rows=finished_raw, published
WITH days AS (
    SELECT yymmdd, count(*) AS n_raw,
        min(epoch_us(ts) + delay_micros) AS first_at, max(epoch_us(ts) + delay_micros) AS last_at
    FROM dated_raw GROUP BY yymmdd
), pause AS (
    SELECT list(first_at ORDER BY yymmdd)[count(*) // 2 + 1] AS held_at FROM days
)
SELECT yymmdd, n_raw, state,
    count(*) FILTER (table_name = 'sentences') AS n_sentences,
    count(*) FILTER (table_name = 'word_index') AS n_words,
    count(*) FILTER (table_name = 'pattern_index') AS n_patterns,
    count(*) FILTER (table_name = 'hashtag_index') AS n_hashtags
FROM (
    SELECT yymmdd, n_raw, CASE
        WHEN yymmdd = max(yymmdd) OVER () THEN 'open'
        WHEN first_at > held_at OR yymmdd >= max(yymmdd) FILTER (first_at <= held_at) OVER () THEN 'missing'
        WHEN last_at > held_at THEN 'stale'
        ELSE 'current'
    END AS state
    FROM days, pause
) LEFT JOIN published USING (yymmdd)
GROUP BY yymmdd, n_raw, state

-- uses: tracked
SELECT to_timestamp(epoch_us(received_at) // 3600000000 * 3600) AS hour_start, term,
    count(*) AS n_statuses, count(*) FILTER ("user".lang = 'en') AS n_kept
FROM statuses JOIN tracked ON contains(lower(text), term) GROUP BY ALL

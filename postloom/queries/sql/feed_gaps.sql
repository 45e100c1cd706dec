WITH gaps AS (
    SELECT lag(received_at) OVER (ORDER BY received_at) AS gap_start, received_at AS gap_end FROM stream_lines
), connections AS (
    SELECT min(received_at) AS opened, max(received_at) AS closed FROM stream_lines GROUP BY conn_id
)
SELECT *, (epoch_us(gap_end) - epoch_us(gap_start)) / 1000000 AS seconds,
    NOT EXISTS (FROM connections WHERE opened <= gap_start AND closed >= gap_end) AS reconnected
FROM gaps WHERE seconds >= 10

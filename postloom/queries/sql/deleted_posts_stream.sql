-- uses: feed_deliveries
SELECT s.seq AS status_line, n.seq AS notice_line, s.status_id, s."user".screen_name AS name,
    epoch_us(n.received_at) - epoch_us(s.received_at) AS lived_micros
FROM feed_deliveries s JOIN feed_deliveries n ON s.status_id = n.deleted_id
WHERE s.text IS NOT NULL AND lived_micros BETWEEN -60000000 AND 86400000000

-- uses: feed_deliveries, tracked
SELECT * FROM feed_deliveries
WHERE EXISTS (FROM tracked WHERE contains(lower(text), term)) OR NOT EXISTS (FROM tracked)

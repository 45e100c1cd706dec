-- uses: deliveries=feed_deliveries, source_rows=finished_raw, published
SELECT * FROM published

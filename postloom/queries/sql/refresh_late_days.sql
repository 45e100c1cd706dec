-- uses: source_rows=old_and_new_raw, published
SELECT * FROM published

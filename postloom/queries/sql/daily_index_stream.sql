-- uses: source_rows=closed_raw, entries
SELECT * EXCLUDE (uses) FROM entries

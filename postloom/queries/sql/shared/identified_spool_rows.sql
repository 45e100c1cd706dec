-- uses: spool_rows
SELECT * FROM spool_rows WHERE id IS NOT NULL

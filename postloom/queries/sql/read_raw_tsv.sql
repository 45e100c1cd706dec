-- uses: spool_rows
SELECT * FROM spool_rows

-- uses: migrated_rows
SELECT * FROM migrated_rows

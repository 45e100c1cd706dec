-- uses: identified_spool_rows, migrated_rows
SELECT 'old' || yymmdd AS yymmdd, id, hash, rtcnt, mess FROM identified_spool_rows
UNION ALL
SELECT 'new' || yymmdd, id, hash, rtcnt, mess FROM migrated_rows

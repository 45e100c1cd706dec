-- uses: dated_raw
-- Each id ends in a letter for the row's fate: w for withdrawn and k for kept.
SELECT yymmdd, hash, rtcnt, mess,
    id || if(status_id IN (SELECT deleted_id FROM deliveries), 'w', 'k') AS id
FROM dated_raw

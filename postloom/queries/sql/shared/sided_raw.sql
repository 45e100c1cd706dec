-- uses: dated_raw
-- Each id ends in a letter for where the row comes from: o for old and n for new.
SELECT yymmdd, id || 'o' AS id, hash, rtcnt, mess FROM raw_posts
UNION ALL
SELECT yymmdd, id || 'n', hash, rtcnt, mess FROM dated_raw

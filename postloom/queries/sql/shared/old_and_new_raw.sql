-- uses: dated_raw
SELECT yymmdd, id, hash, rtcnt, mess FROM raw_posts
UNION ALL
SELECT yymmdd, id, hash, rtcnt, mess FROM dated_raw

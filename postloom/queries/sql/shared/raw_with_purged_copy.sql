-- uses: flooders
-- The rows that survive the purge come a second time, under their day followed by a plus sign.
SELECT yymmdd, id, hash, rtcnt, mess FROM raw_posts
UNION ALL
SELECT yymmdd || '+', id, hash, rtcnt, mess FROM raw_posts ANTI JOIN flooders USING (yymmdd, name)

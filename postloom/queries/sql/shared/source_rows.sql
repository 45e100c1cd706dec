SELECT yymmdd, id, hash, rtcnt, mess FROM raw_posts

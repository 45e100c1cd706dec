-- uses: sentences
SELECT yymmdd, id, mess, hash, rtcnt FROM sentences

-- uses: entries
SELECT yymmdd, term AS word, cnt, id, rtcnt FROM entries WHERE kind = 'hashtag'

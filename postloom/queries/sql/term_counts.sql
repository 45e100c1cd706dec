-- uses: entries
SELECT kind, yymmdd, term, cnt, uses, rtcnt FROM entries

-- uses: entries
SELECT yymmdd, split_part(term, ' ', 1) AS first, split_part(term, ' ', 2) AS second,
    split_part(term, ' ', 3) AS last, cnt, id, rtcnt
FROM entries WHERE kind = 'pattern'

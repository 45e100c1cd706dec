-- uses: asked, pattern_entries
SELECT search_id,
    row_number() OVER (PARTITION BY search_id ORDER BY sum(cnt) DESC, first, second, last)::INT AS rank,
    first, second, last, sum(cnt)::BIGINT AS cnt, sum(rtcnt)::BIGINT AS rtcnt
FROM asked JOIN pattern_entries ON yymmdd BETWEEN first_day AND last_day
WHERE kind = 'pattern' AND len(pieces) = 3
    AND pieces[1] IN ('*', first) AND pieces[2] IN ('*', second) AND pieces[3] IN ('*', last)
GROUP BY search_id, first, second, last QUALIFY rank <= 10

-- uses: word_entries
SELECT yymmdd, pos,
    row_number() OVER (PARTITION BY yymmdd, pos ORDER BY cnt DESC, rtcnt DESC NULLS LAST, word)::INT AS rank,
    word, cnt, rtcnt
FROM word_entries JOIN (SELECT DISTINCT * FROM lexicon) USING (word) QUALIFY rank <= 20

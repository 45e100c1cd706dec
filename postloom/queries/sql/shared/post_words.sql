-- uses: places
SELECT yymmdd, id, word, count(DISTINCT (sentence_nr, word_nr)) AS uses FROM places GROUP BY ALL

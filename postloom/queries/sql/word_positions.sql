-- uses: places
SELECT DISTINCT yymmdd, id, sentence_nr, word_nr, word FROM places

-- uses: sentences
SELECT *, words[word_nr] AS word, words[word_nr + 1] AS next1, words[word_nr + 2] AS next2
FROM (SELECT *, generate_subscripts(words, 1)::INT AS word_nr FROM sentences)

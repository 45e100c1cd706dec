-- uses: places
SELECT DISTINCT array_to_string(pieces, ' ') AS term, yymmdd, id, sentence_nr, word_nr,
    coalesce(array_to_string(words[greatest(word_nr - 5, 1) : word_nr - 1], ' '), '') AS left_words,
    coalesce(array_to_string(words[word_nr + len(pieces) :][:5], ' '), '') AS right_words
FROM (
    SELECT regexp_extract_all(
        translate(term, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^ ]+'
    ) AS pieces FROM track_terms
) JOIN places ON word = pieces[1]
WHERE words[word_nr : word_nr + len(pieces) - 1] = pieces

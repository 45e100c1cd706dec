-- uses: asked, places
SELECT search_id, yymmdd, id, count(DISTINCT (sentence_nr, word_nr)) AS hits
FROM asked JOIN places ON word = pieces[1]
WHERE kind = 'phrase' AND yymmdd BETWEEN first_day AND last_day
    AND words[word_nr : word_nr + len(pieces) - 1] = pieces
GROUP BY ALL

-- uses: asked, post_words
SELECT search_id, yymmdd, id, wanted, vocabulary
FROM (
    SELECT *, [p FOR p IN pieces IF p[1] <> '-'] AS wanted, [p[2:] FOR p IN pieces IF p[1] = '-'] AS excluded
    FROM asked WHERE kind = 'words'
) JOIN (SELECT yymmdd, id, list(word) AS vocabulary FROM post_words GROUP BY ALL)
    ON yymmdd BETWEEN first_day AND last_day
WHERE list_has_any(vocabulary, wanted) AND NOT list_has_any(vocabulary, excluded)

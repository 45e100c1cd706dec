-- uses: cased_sentences
SELECT yymmdd, id, words[i] AS first, words[i + 1] AS second, words[i + 2] AS last
FROM (
    SELECT *, unnest(range(1, len(words) - 1)) AS i
    FROM (SELECT yymmdd, id, string_split(mess, ' ') AS words FROM cased_sentences)
)

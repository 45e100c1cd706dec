-- uses: cased_sentences
SELECT yymmdd, id, unnest(string_split(mess, ' ')) AS word FROM cased_sentences

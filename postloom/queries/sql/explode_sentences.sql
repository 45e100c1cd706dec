-- uses: cased_sentences
SELECT yymmdd, id, mess FROM cased_sentences

-- uses: cased_sentences
SELECT yymmdd, id, lower(hash) AS hash, rtcnt, sentence_nr::INT AS sentence_nr,
    lower(mess) AS mess, string_split(lower(mess), ' ') AS words
FROM cased_sentences

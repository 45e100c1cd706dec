-- uses: source_rows=identified_spool_rows, sentences, word_entries, entries
SELECT 'sentences' AS table_name, yymmdd, concat(id, chr(9), mess, chr(9), hash, chr(9), rtcnt) AS line
FROM sentences
UNION ALL
SELECT 'word_index', yymmdd, concat(concat_ws(chr(9), word, adj, adv, verb, noun, cnt, id), chr(9), rtcnt)
FROM word_entries
UNION ALL
SELECT kind || '_index', yymmdd, concat(concat_ws(chr(9), replace(term, ' ', chr(9)), cnt, id), chr(9), rtcnt)
FROM entries WHERE kind <> 'word'

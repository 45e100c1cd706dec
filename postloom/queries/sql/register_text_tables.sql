-- uses: source_rows=identified_spool_rows, sentences, word_entries, entries
SELECT table_name, yymmdd, term, hash, adj, adv, verb, noun, cnt, id, rtcnt::BIGINT AS rtcnt FROM (
    SELECT 'sentences' AS table_name, yymmdd, mess AS term, hash, id, rtcnt FROM sentences
    UNION ALL BY NAME
    SELECT 'word_index' AS table_name, word AS term, * FROM word_entries
    UNION ALL BY NAME
    SELECT kind || '_index' AS table_name, * FROM entries WHERE kind <> 'word'
)

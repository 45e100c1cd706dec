-- uses: sentences, entries
SELECT 'sentences' AS table_name, yymmdd, mess AS term, NULL::BIGINT AS cnt, id, rtcnt::BIGINT AS rtcnt
FROM sentences
UNION ALL
SELECT kind || '_index', yymmdd, term, cnt, id, rtcnt FROM entries

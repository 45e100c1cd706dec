-- uses: deliveries=feed_deliveries, source_rows=withdrawal_marked_raw, term_uses
SELECT kind, yymmdd, term, count(DISTINCT post) AS cnt_before, count(DISTINCT post) FILTER (kept) AS cnt,
    string_agg(DISTINCT post, ',' ORDER BY post) FILTER (kept) AS id,
    (sum(rtcnt) FILTER (kept))::BIGINT AS rtcnt
FROM (SELECT kind, yymmdd, term, rtcnt, id[:32] AS post, id[33] = 'k' AS kept FROM term_uses)
GROUP BY kind, yymmdd, term HAVING NOT bool_and(kept)

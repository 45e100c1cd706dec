-- uses: source_rows=spool_before_and_after, entries
WITH sides AS (SELECT * REPLACE (yymmdd[4:] AS yymmdd), yymmdd[:3] AS side FROM entries)
SELECT kind, yymmdd, term,
    CASE WHEN n.cnt IS NULL THEN 'only_old' WHEN o.cnt IS NULL THEN 'only_new' ELSE 'changed' END AS verdict,
    coalesce(o.cnt, 0) AS cnt_old, coalesce(n.cnt, 0) AS cnt_new,
    coalesce(len(list_intersect(string_split(n.id, ','), string_split(o.id, ','))), 0) AS n_shared,
    o.rtcnt AS rtcnt_old, n.rtcnt AS rtcnt_new
FROM (FROM sides WHERE side = 'old') o FULL JOIN (FROM sides WHERE side = 'new') n USING (kind, yymmdd, term)
WHERE o.cnt IS DISTINCT FROM n.cnt OR o.id IS DISTINCT FROM n.id OR o.rtcnt IS DISTINCT FROM n.rtcnt

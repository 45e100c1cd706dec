-- uses: source_rows=raw_with_purged_copy, partition_totals
SELECT old.table_name, old.yymmdd,
    (SELECT count(*) FROM flooders WHERE flooders.yymmdd = old.yymmdd) AS n_authors,
    old.n_rows AS rows_before, count(new.term) AS rows_after, sum(new.rtcnt)::BIGINT AS rtcnt_after
FROM partition_totals old
LEFT JOIN published new ON new.table_name = old.table_name AND new.yymmdd = old.yymmdd || '+'
GROUP BY old.table_name, old.yymmdd, old.n_rows

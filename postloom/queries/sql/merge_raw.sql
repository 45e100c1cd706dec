-- uses: dated_raw
SELECT yymmdd, id, deliveries, if(n IS NULL, 'inserted', 'present') AS action, coalesce(n, 1) AS rows_after
FROM (SELECT yymmdd, id, count(*) AS deliveries FROM dated_raw GROUP BY ALL)
LEFT JOIN (SELECT yymmdd, id, count(*) AS n FROM raw_posts GROUP BY ALL) USING (yymmdd, id)

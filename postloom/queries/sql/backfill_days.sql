-- uses: partition_totals
SELECT table_name, yymmdd, if(
    row_number() OVER (PARTITION BY table_name ORDER BY yymmdd)
        <= count(*) OVER (PARTITION BY table_name) // 2 + (table_name = 'sentences')::INT,
    'kept', 'built'
) AS action, n_rows, rtcnt
FROM partition_totals

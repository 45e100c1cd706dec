SELECT id, string_agg(DISTINCT yymmdd, ',' ORDER BY yymmdd) AS days FROM raw_posts GROUP BY id

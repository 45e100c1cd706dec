SELECT yymmdd, count(*) AS n_rows FROM raw_posts
WHERE yymmdd < (SELECT max(yymmdd) FROM raw_posts) GROUP BY yymmdd

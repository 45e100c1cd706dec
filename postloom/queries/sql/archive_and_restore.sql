SELECT * FROM raw_posts WHERE yymmdd < (SELECT max(yymmdd) FROM raw_posts)

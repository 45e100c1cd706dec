SELECT yymmdd, id, lower(mess) AS mess, lower(hash) AS hash FROM raw_posts

SELECT DISTINCT * FROM raw_posts

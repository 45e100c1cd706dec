-- uses: posts
SELECT name, min(yymmdd) AS first_day, max(yymmdd) AS last_day, count(*) AS n_posts,
    arg_max(usertz, turn) AS usertz, arg_max(followers, turn) AS followers,
    arg_max(friends, turn) AS friends,
    arg_max(followers, turn)::BIGINT - arg_min(followers, turn) AS follower_change
FROM (SELECT *, row_number() OVER (ORDER BY yymmdd, "time" NULLS FIRST, id) AS turn FROM posts)
WHERE name IS NOT NULL GROUP BY name

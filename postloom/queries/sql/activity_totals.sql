-- uses: posts
SELECT grouping(yymmdd, hour, usertz)::INT AS level, yymmdd, hour, usertz, count(*) AS n_posts,
    count(DISTINCT name) AS n_authors, count(place) AS n_placed, sum(rtcnt)::BIGINT AS rtcnt
FROM (SELECT *, floor("time" / 10000)::INT AS hour FROM posts)
GROUP BY CUBE (yymmdd, hour, usertz) HAVING count(*) > 0

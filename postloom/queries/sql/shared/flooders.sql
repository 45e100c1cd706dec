-- uses: posts
SELECT yymmdd, name FROM posts GROUP BY yymmdd, name
QUALIFY name IS NOT NULL AND count(*) * 10 > sum(count(*)) OVER (PARTITION BY yymmdd)

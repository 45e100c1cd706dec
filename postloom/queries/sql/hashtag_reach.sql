-- uses: post_tags
SELECT yymmdd, tag, sum(n)::BIGINT AS cnt, count(*) AS n_authors, sum(audience)::BIGINT AS reach,
    max(n) / sum(n) AS top_share
FROM (
    SELECT yymmdd, tag, name, count(*) AS n, greatest(coalesce(max(followers), 0), 0) AS audience
    FROM post_tags WHERE name IS NOT NULL GROUP BY ALL
) GROUP BY yymmdd, tag

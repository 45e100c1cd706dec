-- uses: entries
WITH days AS (
    SELECT DISTINCT yymmdd, strptime(yymmdd, '%Y%m%d')::DATE AS d FROM raw_posts
), baselines AS (
    SELECT a.yymmdd, b.yymmdd AS earlier FROM days a JOIN days b ON a.d - b.d BETWEEN 1 AND 7
), scored AS (
    SELECT e.kind, e.yymmdd, e.term, e.cnt, coalesce(sum(p.cnt), 0)::BIGINT AS earlier_cnt,
        count(*) * (e.cnt + 1) / (earlier_cnt + count(*)) AS score
    FROM entries e JOIN baselines b USING (yymmdd)
    LEFT JOIN entries p ON p.kind = e.kind AND p.term = e.term AND p.yymmdd = b.earlier
    WHERE e.cnt >= 3 GROUP BY 1, 2, 3, 4
)
SELECT kind, yymmdd, row_number() OVER (PARTITION BY kind, yymmdd ORDER BY score DESC, term)::INT AS rank,
    term, cnt, earlier_cnt, score
FROM scored WHERE score > 1 QUALIFY rank <= 20

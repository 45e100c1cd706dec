-- uses: entries
SELECT *, (sum(n_new) OVER (PARTITION BY kind ORDER BY yymmdd))::BIGINT AS n_so_far
FROM (
    SELECT kind, yymmdd, count(*) AS n_terms, count(*) FILTER (turn = 1) AS n_new,
        count(*) FILTER (cnt = 1) AS n_single
    FROM (SELECT *, row_number() OVER (PARTITION BY kind, term ORDER BY yymmdd) AS turn FROM entries)
    GROUP BY kind, yymmdd
)

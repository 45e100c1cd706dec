-- uses: steps
SELECT yymmdd, step, count(*) FILTER (old <> new) AS n_changed,
    sum(length(old) - length(new))::BIGINT AS chars_removed,
    count(*) FILTER (regexp_matches(old, '[^ \t]') AND NOT regexp_matches(new, '[^ \t]')) AS n_emptied
FROM (
    SELECT yymmdd, unnest(range(1, 10))::INT AS step,
        unnest([mess, s1, s2, s3, s4, s5, s6, s7, s8]) AS old,
        unnest([s1, s2, s3, s4, s5, s6, s7, s8, s9]) AS new
    FROM steps WHERE mess IS NOT NULL
) GROUP BY ALL

SELECT yymmdd, sum(copies)::BIGINT AS n_rows, count(*) AS n_posts,
    count(*) FILTER (copies > 1) AS n_repeated, max(copies) AS max_copies,
    sum(coalesce(rtcnt, 0) * (copies - 1))::BIGINT AS surplus_rtcnt,
    count(*) FILTER (yymmdd > first_day) AS n_seen_before
FROM (SELECT yymmdd, id, rtcnt, count(*) AS copies FROM raw_posts GROUP BY ALL)
JOIN (SELECT id, min(yymmdd) AS first_day FROM raw_posts GROUP BY id) USING (id)
GROUP BY yymmdd

-- uses: term_uses
SELECT kind, strftime(date_trunc('week', strptime(yymmdd, '%Y%m%d')), '%Y%m%d') AS week, term,
    count(DISTINCT yymmdd)::INT AS n_days, count(DISTINCT id) AS cnt,
    array_to_string(list_sort(list_distinct(list(id))), ',') AS id, sum(rtcnt)::BIGINT AS rtcnt
FROM term_uses GROUP BY 1, 2, 3

-- uses: term_uses
SELECT kind, yymmdd, term, count(DISTINCT id) AS cnt, count(*) AS uses,
    array_to_string(list_sort(list_distinct(list(id))), ',') AS id, sum(rtcnt)::BIGINT AS rtcnt
FROM term_uses GROUP BY kind, yymmdd, term

-- uses: places
SELECT yymmdd, word, ('0x' || id[1])::INT AS shard, count(DISTINCT id) AS cnt,
    string_agg(DISTINCT id, ',' ORDER BY id) AS id, sum(rtcnt)::BIGINT AS rtcnt
FROM places GROUP BY 1, 2, 3

-- uses: verdicts
WITH kept AS (
    SELECT line_id, nullif(f[1], '') AS id, nullif(f[2], '') AS name, nullif(f[3], '') AS usertz,
        try_cast(regexp_extract(f[4], '^[+-]?[0-9]+\z') AS INT) AS followers,
        try_cast(regexp_extract(f[5], '^[+-]?[0-9]+\z') AS INT) AS friends,
        try_cast(regexp_extract(f[6], '^[+-]?[0-9]+\z') AS INT) AS "time",
        nullif(f[7], '') AS place, nullif(f[8], '') AS hash,
        try_cast(regexp_extract(f[9], '^[+-]?[0-9]+\z') AS INT) AS rtcnt,
        nullif(array_to_string(f[10:], chr(9)), '') AS mess, yymmdd, file_id,
        CASE WHEN "time" BETWEEN 0 AND 235959 AND "time" // 100 % 100 < 60 AND "time" % 100 < 60
            THEN "time" // 10000 * 3600 + "time" // 100 % 100 * 60 + "time" % 100 END AS at_second
    FROM verdicts WHERE verdict IN ('ok', 'unescaped')
), judged AS (
    SELECT * EXCLUDE (file_id, at_second), coalesce(
        at_second - arg_max(at_second, line_id) OVER (PARTITION BY file_id) > 3600, false
    ) AS refiled FROM kept
)
SELECT * REPLACE (strftime(strptime(yymmdd, '%Y%m%d')::DATE - refiled::INT, '%Y%m%d') AS yymmdd)
FROM judged

SELECT nullif(f[1], '') AS id, nullif(f[2], '') AS name, nullif(f[3], '') AS usertz,
    try_cast(regexp_extract(f[4], '^[+-]?[0-9]+\z') AS INT) AS followers,
    try_cast(regexp_extract(f[5], '^[+-]?[0-9]+\z') AS INT) AS friends,
    try_cast(regexp_extract(f[6], '^[+-]?[0-9]+\z') AS INT) AS "time",
    nullif(f[7], '') AS place, nullif(f[8], '') AS hash,
    try_cast(regexp_extract(f[9], '^[+-]?[0-9]+\z') AS INT) AS rtcnt,
    nullif(f[10], '') AS mess, yymmdd
FROM (
    SELECT yymmdd, string_split(piece, chr(9)) AS f
    FROM (SELECT yymmdd, unnest(string_split(line, chr(13))) AS piece FROM spool_lines)
    WHERE regexp_matches(piece, '[^ \t]')
)

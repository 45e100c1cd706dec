-- uses: digested
SELECT id, nullif(name, '') AS name, nullif(usertz, '') AS usertz,
    try_cast(regexp_extract(followers, '^[+-]?[0-9]+\z') AS INT) AS followers,
    try_cast(regexp_extract(friends, '^[+-]?[0-9]+\z') AS INT) AS friends,
    "time"::INT AS "time", nullif(place, '') AS place, nullif(hash, '') AS hash,
    try_cast(regexp_extract(rtcnt, '^[+-]?[0-9]+\z') AS INT) AS rtcnt,
    nullif(mess, '') AS mess, ts, yymmdd, lang, status_id,
    epoch_us(received_at) - epoch_us(ts) AS delay_micros
FROM digested WHERE has_text AND lang <> ''

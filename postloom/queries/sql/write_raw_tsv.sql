SELECT yymmdd, array_to_string([regexp_replace(coalesce(f, ''), '[\t\r\n]', ' ', 'g') FOR f IN [
    id, name, usertz, followers::VARCHAR, friends::VARCHAR,
    if("time" >= 0, printf('%06d', "time"), "time"::VARCHAR), place, hash, rtcnt::VARCHAR, mess
]], chr(9)) AS line
FROM raw_posts

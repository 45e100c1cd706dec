-- uses: flat
SELECT *, md5(concat_ws(
    chr(9), name, usertz, followers, friends, coalesce("time", ''), place, hash, rtcnt, mess
)) AS id
FROM (
    SELECT seq, received_at, status_id, lang, has_text, ts, yymmdd, "time",
        translate(usertz, chr(9) || chr(10), '  ') AS usertz,
        replace(COLUMNS('^(name|followers|friends|place|hash|rtcnt|mess)$'), chr(10), ' ') AS '\1'
    FROM flat
)

-- uses: steps
SELECT yymmdd, id, hash, rtcnt, unnest(pieces) AS mess, generate_subscripts(pieces, 1) AS sentence_nr
FROM (
    SELECT *, [trim(p, ' ') FOR p IN string_split(s9, '.') IF trim(p, ' ') <> ''] AS pieces
    FROM steps
)

-- uses: steps
SELECT yymmdd, id, hash, rtcnt, 1 AS sentence_nr,
    trim(regexp_replace(replace(s8, '.', ''), ' +', ' ', 'g'), ' ') AS mess
FROM steps

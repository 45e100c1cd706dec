-- uses: source_rows
SELECT * FROM (
    SELECT yymmdd, id, rtcnt, unnest(regexp_split_to_array(hash, '[ ",()*]')) AS tag FROM source_rows
) WHERE tag <> ''

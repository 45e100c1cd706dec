-- uses: dated_raw
SELECT * FROM (SELECT *, unnest(regexp_split_to_array(hash, '[ ",()*]')) AS tag FROM dated_raw)
WHERE tag <> ''

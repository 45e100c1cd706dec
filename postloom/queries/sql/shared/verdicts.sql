SELECT *, string_split(line, chr(9)) AS f, len(f)::INT AS n_fields,
    CASE
        WHEN n_fields < 10 THEN 'short'
        WHEN f[1] <> md5(array_to_string(f[2:], chr(9))) THEN 'bad_id'
        WHEN n_fields > 10 OR contains(line, chr(13)) THEN 'unescaped'
        ELSE 'ok'
    END AS verdict
FROM spool_lines

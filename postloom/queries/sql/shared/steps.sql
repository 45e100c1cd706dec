-- uses: source_rows
SELECT *,
    regexp_replace(mess, '(^|[ \t\r\n])(RT:?([ \t\r\n]+|\z))+', ' ', 'g') AS s1,
    regexp_replace(s1, '</?[A-Za-z!][^>]*>|&#?[A-Za-z0-9]+;', ' ', 'g') AS s2,
    regexp_replace(s2, '([hH][tT][tT][pP][sS]?://|(^|[ \t\r\n])[wW]{3}\.)[^ \t\r\n]+', ' ', 'g') AS s3,
    regexp_replace(s3, '@[A-Za-z0-9_]+:?', ' ', 'g') AS s4,
    regexp_replace(s4, '#[\p{L}\p{N}_]+', ' ', 'g') AS s5,
    replace(s5, chr(9), ' ') AS s6,
    regexp_replace(s6, '\.+', '.', 'g') AS s7,
    regexp_replace(s7, '[^A-Za-z0-9 .]', '', 'g') AS s8,
    trim(regexp_replace(s8, ' +', ' ', 'g'), ' ') AS s9
FROM source_rows

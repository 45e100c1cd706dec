SELECT yymmdd, id,
    regexp_replace(mess, '(^|[ \t\r\n])(RT:?([ \t\r\n]+|\z))+', ' ', 'g') AS no_markers,
    regexp_replace(mess, '</?[A-Za-z!][^>]*>|&#?[A-Za-z0-9]+;', ' ', 'g') AS no_markup,
    regexp_replace(
        mess, '([hH][tT][tT][pP][sS]?://|(^|[ \t\r\n])[wW]{3}\.)[^ \t\r\n]+', ' ', 'g'
    ) AS no_links,
    regexp_replace(mess, '@[A-Za-z0-9_]+:?', ' ', 'g') AS no_mentions,
    regexp_replace(mess, '#[\p{L}\p{N}_]+', ' ', 'g') AS no_hashtags,
    replace(mess, chr(9), ' ') AS no_tabs,
    regexp_replace(mess, '\.+', '.', 'g') AS single_dots,
    regexp_replace(mess, '[^A-Za-z0-9 .]', '', 'g') AS alphanumeric,
    trim(regexp_replace(mess, ' +', ' ', 'g'), ' ') AS single_spaces
FROM raw_posts

SELECT search_id, kind, terms, coalesce(first_day, '') AS first_day, coalesce(last_day, '~') AS last_day,
    regexp_extract_all(
        translate(terms, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^ ]+'
    ) AS pieces
FROM searches

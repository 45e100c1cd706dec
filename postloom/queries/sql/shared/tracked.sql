SELECT DISTINCT lower(term) AS term FROM track_terms WHERE term <> ''

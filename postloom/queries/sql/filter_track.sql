-- uses: tracked
SELECT * FROM (
    SELECT seq, text, (SELECT count(*) FROM tracked WHERE contains(lower(text), term))::INT AS n_terms
    FROM statuses
) WHERE n_terms > 0 OR NOT EXISTS (FROM tracked)

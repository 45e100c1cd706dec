-- uses: messages
SELECT conn_id, min(received_at) AS first_at, max(received_at) AS last_at,
    count(*) FILTER (fate = 'blank') AS n_blank,
    count(*) FILTER (fate = 'broken') AS n_broken,
    count(*) FILTER (fate = 'notice') AS n_notice,
    count(*) FILTER (fate = 'other_lang') AS n_other_lang,
    count(*) FILTER (fate = 'no_text') AS n_no_text,
    count(*) FILTER (fate = 'kept') AS n_kept,
    coalesce(max(m."limit".track), 0) AS withheld
FROM (
    SELECT *, CASE
        WHEN regexp_full_match(line, '[ \t]*') THEN 'blank'
        WHEN m IS NULL THEN 'broken'
        WHEN m."delete" IS NOT NULL OR m."limit" IS NOT NULL THEN 'notice'
        WHEN m."user".lang IS DISTINCT FROM 'en' THEN 'other_lang'
        WHEN m.text IS NULL THEN 'no_text'
        ELSE 'kept'
    END AS fate FROM messages
) GROUP BY conn_id

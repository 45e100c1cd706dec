-- uses: messages
SELECT line_id AS seq, received_at, m.id AS status_id, m.text, m.created_at, m.retweet_count,
    m."user", m.place, m.entities, m."delete".status.id AS deleted_id
FROM messages WHERE m IS NOT NULL

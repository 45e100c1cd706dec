SELECT seq, text FROM statuses WHERE text IS NOT NULL

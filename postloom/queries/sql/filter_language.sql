SELECT seq, text FROM statuses WHERE "user".lang = 'en'

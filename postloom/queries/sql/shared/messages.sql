SELECT *, CASE WHEN json_valid(line) AND regexp_matches(line, '^\s*\{') THEN from_json(line, '{
    "id": "BIGINT", "text": "VARCHAR", "created_at": "VARCHAR", "retweet_count": "VARCHAR",
    "user": {"screen_name": "VARCHAR", "lang": "VARCHAR", "time_zone": "VARCHAR",
             "followers_count": "VARCHAR", "friends_count": "VARCHAR"},
    "place": {"country_code": "VARCHAR"}, "entities": {"hashtags": [{"text": "VARCHAR"}]},
    "delete": {"status": {"id": "BIGINT"}}, "limit": {"track": "BIGINT"}
}') END AS m
FROM stream_lines

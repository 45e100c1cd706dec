-- uses: deliveries
SELECT seq, received_at, status_id, "user".lang AS lang, text IS NOT NULL AS has_text,
    coalesce("user".screen_name, '') AS name,
    coalesce("user".time_zone, '') AS usertz,
    coalesce("user".followers_count, '') AS followers,
    coalesce("user".friends_count, '') AS friends,
    coalesce(place.country_code, '') AS place,
    coalesce(retweet_count, '') AS rtcnt,
    coalesce(text, '') AS mess,
    coalesce(array_to_string(
        tags[:coalesce(list_position([t IS NULL FOR t IN tags], true) - 1, len(tags))], ' '
    ), '') AS hash,
    timezone('UTC', clock) AS ts, strftime(clock, '%Y%m%d') AS yymmdd, strftime(clock, '%H%M%S') AS "time"
FROM (
    SELECT *, [entry.text FOR entry IN entities.hashtags] AS tags,
        CASE WHEN regexp_full_match(
            created_at, '[A-Z][a-z]{2} [A-Z][a-z]{2} \d\d ([01]\d|2[0-3])(:[0-5]\d){2} [+-]\d{4} \d{4}'
        ) THEN try_strptime(created_at[5:20] || created_at[27:], '%b %d %H:%M:%S %Y') END AS clock
    FROM deliveries
)

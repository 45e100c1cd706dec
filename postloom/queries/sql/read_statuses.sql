-- uses: feed_deliveries
SELECT text, created_at, retweet_count, "user".*, place.country_code,
    len(entities.hashtags)::INT AS n_tags,
    CASE WHEN n_tags = 0 THEN ''
        ELSE array_to_string([coalesce(entry.text, '') FOR entry IN entities.hashtags], '|') END AS tags
FROM feed_deliveries

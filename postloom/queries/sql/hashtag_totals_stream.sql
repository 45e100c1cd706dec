-- uses: new_tag_uses
SELECT tag, count(*) AS uses, sum(rtcnt)::BIGINT AS rtcnt, min(ts) AS first_ts, max(ts) AS last_ts,
    last(id ORDER BY ts, id) AS last_id
FROM new_tag_uses GROUP BY tag

-- uses: asked, post_tags
SELECT search_id,
    row_number() OVER (PARTITION BY search_id ORDER BY rtcnt DESC NULLS LAST, yymmdd, id)::INT AS rank,
    yymmdd, id, name, rtcnt, mess, count(*) OVER (PARTITION BY search_id) AS n_hits
FROM asked JOIN post_tags ON tag = trim(terms, ' ')
WHERE kind = 'hashtag' AND yymmdd BETWEEN first_day AND last_day QUALIFY rank <= 20

-- uses: posts
WITH timed AS (
    SELECT *, epoch(strptime(yymmdd, '%Y%m%d'))::BIGINT
        + "time" // 10000 * 3600 + "time" // 100 % 100 * 60 + "time" % 100 AS moment
    FROM posts WHERE "time" BETWEEN 0 AND 235959 AND "time" // 100 % 100 < 60 AND "time" % 100 < 60
), reposts AS (
    SELECT *, lower(regexp_extract(mess, '^RT @([A-Za-z0-9_]+): ', 1)) AS source,
        mess[length(source) + 7:] AS body
    FROM timed WHERE source <> ''
)
SELECT r.yymmdd, r.id, r.source, o.yymmdd AS origin_day, o.id AS origin_id, r.moment - o.moment AS delay_seconds
FROM reposts r LEFT JOIN timed o
    ON translate(o.name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') = r.source
    AND o.moment < r.moment
    AND (o.mess = r.body OR ends_with(r.body, ' ...') AND starts_with(o.mess, left(r.body, -4)))
QUALIFY row_number() OVER (PARTITION BY r.yymmdd, r.id ORDER BY o.moment DESC, o.id) = 1

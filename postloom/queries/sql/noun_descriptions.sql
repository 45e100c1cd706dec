-- uses: places
SELECT noun, row_number() OVER (PARTITION BY noun ORDER BY count(*) DESC, adjective)::INT AS rank,
    adjective, count(*) AS cnt, sum(rtcnt)::BIGINT AS rtcnt
FROM (
    SELECT DISTINCT yymmdd, id, rtcnt, word AS adjective, next1 AS noun FROM places
    WHERE word IN (SELECT word FROM lexicon WHERE pos = 'adj')
        AND next1 IN (SELECT word FROM lexicon WHERE pos = 'noun')
) GROUP BY noun, adjective QUALIFY rank <= 5

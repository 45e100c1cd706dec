-- uses: places, tag_uses
SELECT 'word' AS kind, yymmdd, word AS term, id, rtcnt FROM places
UNION ALL
SELECT 'pattern', yymmdd, word || ' ' || next1 || ' ' || next2, id, rtcnt
FROM places WHERE next2 IS NOT NULL
UNION ALL
SELECT 'hashtag', yymmdd, tag, id, rtcnt FROM tag_uses

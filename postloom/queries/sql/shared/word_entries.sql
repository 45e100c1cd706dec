-- uses: entries
SELECT yymmdd, term AS word,
    term IN (SELECT word FROM lexicon WHERE pos = 'adj') AS adj,
    term IN (SELECT word FROM lexicon WHERE pos = 'adv') AS adv,
    term IN (SELECT word FROM lexicon WHERE pos = 'verb') AS verb,
    term IN (SELECT word FROM lexicon WHERE pos = 'noun') AS noun,
    cnt, id, rtcnt, uses
FROM entries WHERE kind = 'word'

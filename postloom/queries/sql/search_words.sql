-- uses: word_candidates, posts
SELECT search_id, yymmdd, id, name, rtcnt FROM word_candidates JOIN posts USING (yymmdd, id)
WHERE list_has_all(vocabulary, wanted)

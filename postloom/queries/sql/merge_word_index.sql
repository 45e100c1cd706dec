-- uses: source_rows=sided_raw, word_entries
SELECT yymmdd, word, adj, adv, verb, noun, len(ids) AS cnt, array_to_string(ids, ',') AS id, rtcnt, action
FROM (
    SELECT * EXCLUDE (id, cnt), list_sort(list_distinct([i[:32] FOR i IN string_split(id, ',')])) AS ids,
        CASE WHEN NOT contains(id, 'o') THEN 'inserted' WHEN contains(id, 'n') THEN 'updated'
            ELSE 'kept' END AS action
    FROM word_entries
)

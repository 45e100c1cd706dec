-- uses: word_entries
SELECT DISTINCT word, adj, adv, verb, noun FROM word_entries

-- uses: word_entries
SELECT * EXCLUDE (uses) FROM word_entries

-- uses: cased_sentences=dotless_texts, pattern_entries
SELECT * FROM pattern_entries

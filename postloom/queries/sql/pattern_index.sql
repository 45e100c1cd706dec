-- uses: pattern_entries
SELECT * FROM pattern_entries

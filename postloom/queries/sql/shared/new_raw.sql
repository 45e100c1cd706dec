-- uses: any_language_raw
SELECT * EXCLUDE (lang) FROM any_language_raw WHERE lang = 'en'

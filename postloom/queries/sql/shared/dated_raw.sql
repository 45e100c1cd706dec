-- uses: new_raw
SELECT * FROM new_raw WHERE yymmdd IS NOT NULL

-- uses: steps
SELECT yymmdd, id, nullif(s9, '') AS clean FROM steps

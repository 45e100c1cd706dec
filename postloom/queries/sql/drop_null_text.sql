-- uses: steps
SELECT yymmdd, id, s9 AS mess FROM steps WHERE s9 <> ''

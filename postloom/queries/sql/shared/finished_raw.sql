-- uses: dated_raw
SELECT * FROM dated_raw WHERE yymmdd < (SELECT max(yymmdd) FROM dated_raw)

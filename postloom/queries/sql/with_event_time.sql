-- uses: flat
SELECT seq, ts, yymmdd, "time" FROM flat

-- uses: flat
SELECT seq, hash FROM flat

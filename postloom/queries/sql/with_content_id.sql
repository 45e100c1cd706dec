-- uses: digested
SELECT seq, id FROM digested

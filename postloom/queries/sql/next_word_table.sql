-- uses: chain
SELECT * FROM chain

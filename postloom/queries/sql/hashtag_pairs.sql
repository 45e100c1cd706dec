-- uses: tag_pairs
SELECT *, cnt / (cnt_a + cnt_b - cnt) AS overlap FROM tag_pairs

-- uses: word_entries
SELECT yymmdd, count(*) AS n_words, count(*) FILTER (n > 0) AS n_known,
    count(*) FILTER (n > 1) AS n_ambiguous, sum(uses)::BIGINT AS uses,
    sum(if(n > 0, uses, 0))::BIGINT AS known_uses, sum(if(n > 0, uses, 0)) / sum(uses) AS coverage
FROM (SELECT *, adj::INT + adv::INT + verb::INT + noun::INT AS n FROM word_entries) GROUP BY yymmdd

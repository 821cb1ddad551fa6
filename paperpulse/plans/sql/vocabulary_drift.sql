WITH weights AS (
    SELECT family, year, term, papers / sum(papers) OVER (PARTITION BY family, year) AS p
    FROM family_term_years
    WHERE field = 'summary' AND kind = 'word'
)
SELECT
    family, year,
    sum(
        coalesce(p * log2(2 * p / (p + coalesce(q, 0))), 0)
        + coalesce(q * log2(2 * q / (q + coalesce(p, 0))), 0)
    ) / 2 AS divergence,
    count(*) FILTER (q IS NULL) AS new_words,
    count(*) FILTER (p IS NULL) AS dropped_words,
    count(p * q) AS shared_words
FROM weights
FULL JOIN (SELECT family, year + 1 AS year, term, p AS q FROM weights) USING (family, year, term)
GROUP BY family, year
HAVING count(p) > 0 AND count(q) > 0

WITH words AS (
    SELECT * FROM occurrences WHERE field = 'summary' AND kind = 'word' AND id IS NOT NULL
),
shares AS (
    SELECT
        domain, term AS word, n AS papers, n / total AS p,
        anywhere / grand_total AS q, p * ln(p / q) AS score
    FROM (SELECT domain, term, count(DISTINCT id) AS n FROM words GROUP BY ALL)
    JOIN (SELECT term, count(DISTINCT id) AS anywhere FROM words GROUP BY ALL) USING (term)
    JOIN (SELECT domain, count(DISTINCT id) AS total FROM papers GROUP BY ALL) USING (domain),
    (SELECT count(DISTINCT id) AS grand_total FROM papers)
)
SELECT
    domain,
    (row_number() OVER (PARTITION BY domain ORDER BY round(score, 9) DESC, word))::INT AS rank,
    word, papers, score
FROM shares
WHERE papers >= 2 AND p > q
QUALIFY rank <= 20

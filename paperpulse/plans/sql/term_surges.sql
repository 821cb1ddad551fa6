WITH counts AS (SELECT * FROM family_term_years WHERE field = 'summary' AND kind = 'bigram'),
surges AS (
    SELECT
        c.family, c.term AS bigram, c.year, c.papers, coalesce(p.papers, 0) AS previous,
        (previous + 1) * n.total / m.total AS expected,
        (c.papers - expected) / sqrt(expected) AS score
    FROM counts c
    JOIN family_years n ON n.family = c.family AND n.year = c.year
    JOIN family_years m ON m.family = c.family AND m.year = c.year - 1
    LEFT JOIN counts p ON p.family = c.family AND p.term = c.term AND p.year = c.year - 1
)
SELECT
    family,
    (row_number() OVER (
        PARTITION BY family ORDER BY round(score, 9) DESC, year, bigram
    ))::INT AS rank,
    bigram, year, papers, previous, expected, score
FROM surges
WHERE papers >= 2 AND papers > expected
QUALIFY rank <= 20

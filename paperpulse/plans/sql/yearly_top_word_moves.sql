WITH ranked AS (
    SELECT
        *, (row_number() OVER (PARTITION BY family, year ORDER BY papers DESC, term))::INT AS rank
    FROM family_term_years
    WHERE field = 'title' AND kind = 'word'
)
SELECT
    r.family, r.year, r.rank, r.term AS word, r.papers,
    p.rank AS previous_rank, coalesce(p.papers, 0) AS previous_papers
FROM ranked r
LEFT JOIN ranked p ON p.family = r.family AND p.term = r.term AND p.year = r.year - 1
WHERE r.rank <= 20

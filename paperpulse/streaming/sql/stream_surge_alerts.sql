WITH weekly AS (
    SELECT term, week_start, count(DISTINCT entry_id) AS papers
    FROM deliveries JOIN watched ON list_contains(summary_terms, term)
    WHERE updated IS NOT NULL
    GROUP BY ALL
)
SELECT w.term, w.week_start, w.papers, coalesce(sum(b.papers), 0) / 4 AS baseline
FROM weekly w
LEFT JOIN weekly b
    ON b.term = w.term AND b.week_start BETWEEN w.week_start - 28 AND w.week_start - 7
GROUP BY ALL
HAVING w.papers >= 2 AND w.papers >= 2 * baseline

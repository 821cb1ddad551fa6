WITH hits AS (
    SELECT
        *,
        ln(1 + (
            SELECT count(DISTINCT id) FROM papers
        ) / count(*) OVER (PARTITION BY term)) AS weight
    FROM (
        SELECT DISTINCT id, term FROM paper_rows JOIN watched ON list_contains(summary_terms, term)
    )
    WHERE id IS NOT NULL
),
matches AS (
    SELECT watchlist, id, list(term ORDER BY term) AS matched, sum(weight) AS score
    FROM hits JOIN (SELECT DISTINCT * FROM watch_terms) USING (term)
    GROUP BY ALL
)
SELECT
    watchlist,
    (row_number() OVER (
        PARTITION BY watchlist ORDER BY round(score, 9) DESC, submission_date DESC NULLS LAST, id
    ))::INT AS rank,
    id, submission_date, matched, score
FROM matches
JOIN (SELECT id, max(submission_date) AS submission_date FROM papers GROUP BY id) USING (id)
QUALIFY rank <= 20

SELECT
    *,
    (first_date - min(first_date) OVER (PARTITION BY term))::INT AS lag_days,
    (rank() OVER (PARTITION BY term ORDER BY first_date))::INT AS arrival
FROM (
    SELECT
        term, domain, count(DISTINCT id) AS papers, min(submission_date) AS first_date,
        first(id ORDER BY submission_date, id) AS first_id
    FROM dated_rows JOIN watched ON list_contains(summary_terms, term)
    GROUP BY ALL
)

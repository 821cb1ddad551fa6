SELECT
    family,
    (row_number() OVER (PARTITION BY family ORDER BY growth DESC, recent DESC, term))::INT AS rank,
    term, recent, earlier, growth, first_date
FROM (
    SELECT
        family, term,
        count(DISTINCT id) FILTER (submission_date >= DATE '2022-01-01') AS recent,
        count(DISTINCT id) FILTER (submission_date < DATE '2022-01-01') AS earlier,
        (recent + 1) / (earlier + 1) AS growth,
        min(submission_date) AS first_date
    FROM family_occurrences
    WHERE field = 'summary' AND id IS NOT NULL AND submission_date IS NOT NULL
    GROUP BY family, term
)
WHERE recent >= 2
QUALIFY rank <= 50

SELECT word, year, block, count(*)::INT AS papers, list(id ORDER BY id) AS ids
FROM (
    SELECT *, ((row_number() OVER (PARTITION BY word, year ORDER BY id) - 1) // 1000)::INT AS block
    FROM (
        SELECT DISTINCT term AS word, year(submission_date)::INT AS year, id
        FROM occurrences
        WHERE kind = 'word'
    )
    WHERE id IS NOT NULL AND year IS NOT NULL
)
GROUP BY ALL

WITH enriched AS (
    SELECT l.*, score
    FROM lemmatised_texts l
    JOIN scored_texts s ON l.text IS NOT DISTINCT FROM s.text
)
SELECT
    year(submission_date)::INT AS year, domain, id, submission_date,
    t.tokens AS cleaned_title, s.tokens AS cleaned_summary,
    t.score::FLOAT AS sentiment_title, s.score::FLOAT AS sentiment_summary
FROM papers
JOIN enriched t ON t.text IS NOT DISTINCT FROM title
JOIN enriched s ON s.text IS NOT DISTINCT FROM summary

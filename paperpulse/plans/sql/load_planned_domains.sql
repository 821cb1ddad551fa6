SELECT
    domain, slice_year, id, submission_date,
    title_tokens AS cleaned_title, summary_tokens AS cleaned_summary,
    t.score::FLOAT AS sentiment_title, s.score::FLOAT AS sentiment_summary
FROM planned_rows
JOIN scored_texts t ON t.text IS NOT DISTINCT FROM title
JOIN scored_texts s ON s.text IS NOT DISTINCT FROM summary

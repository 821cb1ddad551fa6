WITH loaded AS (
    SELECT * FROM planned_entries JOIN lemmatised_texts ON text IS NOT DISTINCT FROM title
),
terms AS (
    SELECT domain, entry_id, submission_date, 'word' AS kind, unnest(tokens) AS term FROM loaded
    UNION ALL
    SELECT domain, entry_id, submission_date, 'bigram', unnest(bigrams) FROM loaded
)
SELECT
    domain, 'avg_authors' AS report, strftime(submission_date, '%Y-%m') AS period,
    NULL::VARCHAR AS term, avg(len(author)) AS value
FROM loaded GROUP BY ALL
UNION ALL
SELECT domain, 'top_' || kind || 's_title', NULL, term, count(DISTINCT entry_id) AS entries
FROM terms GROUP BY domain, kind, term
QUALIFY row_number() OVER (PARTITION BY domain, kind ORDER BY entries DESC, term) <= 20
UNION ALL
SELECT domain, kind || '_trends', strftime(submission_date, '%Y'), term, count(DISTINCT entry_id)
FROM terms JOIN default_terms USING (term) GROUP BY ALL

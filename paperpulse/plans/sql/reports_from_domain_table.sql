WITH loaded AS (
    SELECT *, strftime(submission_date, '%Y-%m') AS month FROM papers
    WHERE domain = 'hep-ex' AND slice_year >= 2000 AND slice_year < 2025
), lengths AS (
    SELECT id, submission_date, month, unnest([
        {field: 'title', content: [title], length: len(string_split(title, ' '))},
        {field: 'summary', content: [summary], length: len(string_split(summary, ' '))},
        {field: 'author', content: author, length: len(author)},
        {field: 'categories', content: categories, length: len(categories)}
    ], max_depth := 2)
    FROM loaded
), found AS (
    SELECT id, strftime(submission_date, '%Y') AS year, field, unnest(tokens || bigrams) AS term
    FROM (
        SELECT id, submission_date, 'title' AS field, title AS text FROM loaded
        UNION ALL SELECT id, submission_date, 'summary', summary FROM loaded
    ) JOIN lemmatised_texts USING (text)
), countings(counting) AS (VALUES ('rows'), ('papers'))
SELECT
    counting, 'distinct' AS report, 'id' AS field, month AS period, NULL::VARCHAR AS term,
    count(DISTINCT id)::DOUBLE AS value
FROM loaded, countings GROUP BY counting, month
UNION ALL
SELECT counting, 'distinct', 'primary_category', month, NULL, count(DISTINCT primary_category)
FROM loaded, countings GROUP BY counting, month
UNION ALL
SELECT 'rows', 'mean_length', field, month, NULL, avg(length) FROM lengths GROUP BY field, month
UNION ALL
SELECT 'papers', 'mean_length', field, month, NULL, avg(length)
FROM (SELECT DISTINCT * FROM lengths) GROUP BY field, month
UNION ALL
SELECT counting, 'trends', field, year, term, if(counting = 'rows', count(*), count(DISTINCT id))
FROM found JOIN default_terms USING (term), countings GROUP BY counting, field, year, term
UNION ALL
SELECT counting, report, field, NULL, term, value
FROM (
    SELECT
        counting, if(contains(term, ' '), 'top_bigrams', 'top_words') AS report, field, term,
        if(counting = 'rows', count(*), count(DISTINCT id)) AS value
    FROM found, countings GROUP BY counting, field, term
)
WHERE value > 0
QUALIFY row_number() OVER (PARTITION BY counting, report, field ORDER BY value DESC, term) <= 20

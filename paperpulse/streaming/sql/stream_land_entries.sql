SELECT DISTINCT
    domain, year AS slice_year, entry_id AS id, title, summary, submission_date, author,
    primary_category, categories
FROM deliveries JOIN load_plan ON list_contains(categories, domain)
WHERE published IS NOT NULL

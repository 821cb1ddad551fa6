SELECT
    domain, year AS slice_year, entry_id AS id, title, summary, submission_date, author,
    primary_category, categories
FROM missing_entries

SELECT
    family, domain, slice_year, id, title, summary, submission_date, author, primary_category,
    categories
FROM family_rows

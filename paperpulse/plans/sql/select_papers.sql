SELECT DISTINCT
    load_plan.domain AS category, id, title, summary, submission_date, author, primary_category,
    categories
FROM papers JOIN load_plan ON list_contains(categories, load_plan.domain)

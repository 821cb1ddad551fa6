SELECT
    domain, slice_year, count(*) AS row_count, count(DISTINCT id) AS papers,
    coalesce(sum(len(author)), 0)::BIGINT AS author_names,
    coalesce(sum(len(categories)), 0)::BIGINT AS category_terms,
    count(*) FILTER (author IS NULL) AS null_author_lists,
    min(submission_date) AS first_date, max(submission_date) AS last_date
FROM papers
GROUP BY ALL

SELECT domain, slice_year, id, list_filter([
    CASE WHEN regexp_full_match(coalesce(id, ''), '[\x09-\x0d ]*') THEN 'no_id' END,
    CASE WHEN regexp_full_match(coalesce(title, ''), '[\x09-\x0d ]*') THEN 'no_title' END,
    CASE WHEN regexp_full_match(coalesce(summary, ''), '[\x09-\x0d ]*') THEN 'no_summary' END,
    CASE WHEN submission_date IS NULL THEN 'no_date' END,
    CASE WHEN year(submission_date) != slice_year THEN 'wrong_year' END,
    CASE WHEN list_count(coalesce(author, [])) = 0 THEN 'no_authors' END,
    CASE WHEN NOT list_contains(coalesce(categories, []), domain) THEN 'wrong_domain' END
], lambda reason: reason IS NOT NULL) AS reasons
FROM papers
WHERE len(reasons) > 0

SELECT
    regexp_replace(id, 'v[0-9]+$', '') AS paper_key,
    count(*) AS copies,
    list(DISTINCT domain ORDER BY domain) AS domains,
    count(DISTINCT id) AS ids,
    count(DISTINCT [submission_date]) AS dates,
    count(DISTINCT [title]) AS titles,
    count(DISTINCT [summary]) AS summaries,
    count(DISTINCT [author]) AS author_lists
FROM papers
WHERE id IS NOT NULL
GROUP BY paper_key
HAVING greatest(ids, dates, titles, summaries, author_lists) > 1

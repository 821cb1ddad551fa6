SELECT domain, field, strftime(submission_date, '%Y') AS year, term AS word, count(*) AS count
FROM occurrences JOIN default_terms USING (term)
WHERE kind = 'word'
GROUP BY ALL

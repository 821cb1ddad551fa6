SELECT domain, field, strftime(submission_date, '%Y') AS year, term AS bigram, count(*) AS count
FROM occurrences JOIN default_terms USING (term)
WHERE kind = 'bigram'
GROUP BY ALL

SELECT DISTINCT term, field, id, submission_date
FROM occurrences JOIN watched USING (term)
WHERE id IS NOT NULL

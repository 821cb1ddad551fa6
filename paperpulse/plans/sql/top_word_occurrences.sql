SELECT domain, field, term AS word, count(*) AS count
FROM occurrences
WHERE kind = 'word'
GROUP BY domain, field, term
QUALIFY row_number() OVER (PARTITION BY domain, field ORDER BY count DESC, term) <= 20

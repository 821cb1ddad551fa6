SELECT domain, field, term AS bigram, count(*) AS count
FROM occurrences
WHERE kind = 'bigram'
GROUP BY domain, field, term
QUALIFY row_number() OVER (PARTITION BY domain, field ORDER BY count DESC, term) <= 20

SELECT family, year, term AS bigram, count
FROM default_trends
WHERE field = 'summary' AND kind = 'bigram'

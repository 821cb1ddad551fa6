SELECT term, year, count(DISTINCT entry_id) AS papers, max(fetched_at) AS last_fetched
FROM deliveries JOIN watched ON list_contains(summary_terms, term)
WHERE published IS NOT NULL
GROUP BY ALL

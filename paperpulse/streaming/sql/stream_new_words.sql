SELECT
    word, min(fetched_at) AS first_fetched,
    first(entry_id ORDER BY fetched_at, delivery_id) AS first_entry_id,
    count(DISTINCT entry_id) AS papers
FROM deliveries, unnest(title_tokens) words(word)
WHERE word NOT IN (SELECT term FROM occurrences)
GROUP BY word

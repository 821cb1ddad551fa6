SELECT
    category,
    (row_number() OVER (PARTITION BY category ORDER BY published DESC, entry_id))::INT AS rank,
    entry_id AS id, submission_date, title, author
FROM latest_entries, unnest(list_distinct(categories)) listed(category)
WHERE published IS NOT NULL
QUALIFY rank <= 500

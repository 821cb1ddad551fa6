SELECT entry_id AS id, title, summary, submission_date, author, primary_category, categories
FROM latest_entries

SELECT paper_key, version, delivery_id, submission_date, updated, title, categories
FROM newest_versions

SELECT * EXCLUDE (report) FROM monthly_trends WHERE report = 'avg_authors'

SELECT family, strftime(submission_date, '%Y-%m') AS month, count(DISTINCT entry_id) AS papers
FROM (SELECT *, unnest(categories) AS category FROM deliveries WHERE published IS NOT NULL)
JOIN families ON starts_with(translate(category, '-.', '__'), translate(family, '-.', '__'))
GROUP BY ALL

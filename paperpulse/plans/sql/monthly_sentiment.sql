SELECT
    family, month, count(*) AS abstracts, avg(score) AS mean_sentiment,
    count(*) FILTER (score > 0) AS positive, count(*) FILTER (score < 0) AS negative
FROM (SELECT DISTINCT family, month, id, submission_date, summary FROM dated_family_rows)
JOIN scored_texts ON text IS NOT DISTINCT FROM summary
GROUP BY ALL

WITH merged AS (
    SELECT
        year(min(submission_date))::INT AS year, min(summary) AS summary,
        min(primary_category) AS primary_category
    FROM papers WHERE id IS NOT NULL GROUP BY id
), rates AS (
    SELECT
        term, year, primary_category,
        count(*) / sum(count(*)) OVER (PARTITION BY term, year) AS weight,
        avg(list_contains(tokens || bigrams, term)::INT) AS rate
    FROM merged JOIN plain_texts ON text IS NOT DISTINCT FROM summary, watched
    WHERE year IS NOT NULL AND primary_category IS NOT NULL
    GROUP BY term, year, primary_category
), compared AS (
    SELECT
        term, year, primary_category,
        coalesce(a.weight, 0) AS w0, coalesce(b.weight, 0) AS w1,
        coalesce(a.rate, b.rate) AS r0, coalesce(b.rate, a.rate) AS r1
    FROM (SELECT * REPLACE (year + 1 AS year) FROM rates) a
    FULL JOIN rates b USING (term, year, primary_category)
)
SELECT
    term, year, primary_category,
    (r1 - r0) * (w0 + w1) / 2 AS uptake, (w1 - w0) * (r0 + r1) / 2 AS mix
FROM compared
WHERE r0 + r1 > 0 AND year IN (SELECT year FROM rates) AND year - 1 IN (SELECT year FROM rates)

SELECT
    year, primary_category, other_category, papers, primary_papers, papers / primary_papers AS share
FROM (
    SELECT year, primary_category, other_category, count(DISTINCT id) AS papers
    FROM dated_rows, unnest(categories) listed(other_category)
    WHERE other_category != primary_category
    GROUP BY ALL
)
JOIN (
    SELECT year, primary_category, count(DISTINCT id) AS primary_papers FROM dated_rows GROUP BY ALL
) USING (year, primary_category)

SELECT
    planned.domain, p.month, count(DISTINCT p.id) AS expected,
    count(DISTINCT p.id) FILTER (landed.id IS NULL) AS missing
FROM dated_rows p
JOIN load_plan planned
    ON list_contains(p.categories, planned.domain) AND planned.domain != p.domain
    AND p.year >= start_year AND p.year < end_year
LEFT JOIN papers landed ON landed.id = p.id AND landed.domain = planned.domain
GROUP BY ALL

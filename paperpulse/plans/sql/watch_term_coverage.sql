SELECT
    family, term, count(papers) > 0 AS found, coalesce(max(papers), 0) AS peak_count,
    first(year ORDER BY papers DESC, year) AS peak_year,
    max(peak_count) OVER (PARTITION BY family) AS overall_peak
FROM (SELECT family, term FROM families, watched)
LEFT JOIN (SELECT * FROM family_term_years WHERE field = 'summary') USING (family, term)
GROUP BY family, term

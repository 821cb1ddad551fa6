SELECT
    family, report, term, count(*) AS points,
    CASE WHEN points > 1 THEN regr_slope(value, x) END AS slope,
    CASE WHEN points > 1 THEN regr_intercept(value, x) END AS intercept
FROM (SELECT *, left(period || '-01-01', 10)::DATE - DATE '1970-01-01' AS x FROM published_reports)
WHERE x IS NOT NULL AND value IS NOT NULL
GROUP BY family, report, term

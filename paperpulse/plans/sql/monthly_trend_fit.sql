SELECT
    domain, metric, count(*) AS points,
    CASE WHEN points > 1 THEN regr_slope(value, x) END AS slope,
    CASE WHEN points > 1 THEN regr_intercept(value, x) END AS intercept
FROM (
    SELECT
        domain, (month || '-01')::DATE - DATE '1970-01-01' AS x,
        unnest(['papers', 'title_words', 'summary_words', 'authors']) AS metric,
        unnest([papers, avg_title_words, avg_summary_words, avg_authors]) AS value
    FROM domain_months
)
WHERE x IS NOT NULL AND value IS NOT NULL
GROUP BY domain, metric

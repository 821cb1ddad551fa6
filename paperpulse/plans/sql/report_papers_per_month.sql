SELECT family, month, value::BIGINT AS value, slope, fit, band_low, band_high
FROM monthly_trends
WHERE report = 'papers_per_month'

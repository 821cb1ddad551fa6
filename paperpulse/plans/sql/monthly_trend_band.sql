SELECT family, report, point, x, fit, fit - half AS band_low, fit + half AS band_high
FROM (
    SELECT
        family, report, step::INT AS point, first_x + step * (last_x - first_x) / 99 AS x,
        intercept + slope * x AS fit, margin * sqrt(1 / n + (x - mean_x) ^ 2 / sxx) AS half
    FROM monthly_lines, range(100) steps(step)
)

WITH calendar AS (
    SELECT family, strftime(unnest(generate_series(
        date_trunc('month', min(submission_date)), max(submission_date), INTERVAL 1 MONTH
    )), '%Y-%m') AS month
    FROM dated_family_rows GROUP BY family
),
totals AS (
    SELECT
        family, month, count(DISTINCT id) AS papers,
        CASE WHEN row_number() OVER months >= 12
            THEN sum(count(DISTINCT id)) OVER (months ROWS 11 PRECEDING) END::BIGINT
            AS trailing_year
    FROM calendar LEFT JOIN dated_family_rows USING (family, month)
    GROUP BY family, month
    WINDOW months AS (PARTITION BY family ORDER BY month)
)
SELECT
    *,
    trailing_year / nullif(lag(trailing_year, 12) OVER in_order, 0) - 1 AS growth,
    (sum(papers) OVER in_order)::BIGINT AS running_total
FROM totals
WINDOW in_order AS (PARTITION BY family ORDER BY month)

WITH planned AS (
    SELECT domain, unnest(range(start_year, end_year))::INT AS slice_year, true AS is_planned
    FROM load_plan
),
landed AS (
    SELECT
        domain, slice_year, count(*) AS n,
        list(month(submission_date)) FILTER (year(submission_date) = slice_year) AS months,
        count(*) FILTER (year(submission_date) != slice_year) AS misfiled,
        count(*) FILTER (submission_date IS NULL) AS undated
    FROM papers GROUP BY ALL
),
slices AS (
    SELECT
        *,
        [m::INT FOR m IN range(1, 13) IF NOT list_contains(coalesce(months, []), m)] AS empty_months
    FROM planned FULL JOIN landed USING (domain, slice_year)
)
SELECT
    domain, slice_year,
    CASE
        WHEN is_planned IS NULL THEN 'unplanned'
        WHEN n IS NULL THEN 'missing'
        WHEN len(empty_months) > 0 THEN 'partial'
        ELSE 'complete'
    END AS status,
    coalesce(n, 0) AS row_count, empty_months,
    coalesce(misfiled, 0) AS misfiled_rows, coalesce(undated, 0) AS undated_rows
FROM slices

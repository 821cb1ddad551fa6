WITH loaded AS (
    SELECT domain, slice_year, true AS kept, title_tokens, summary_tokens FROM planned_rows
    UNION ALL
    SELECT domain, year, false, title_tokens, summary_tokens FROM missing_entries
)
SELECT
    domain,
    (count(DISTINCT slice_year) FILTER (kept))::INT AS years_kept,
    (count(DISTINCT slice_year) FILTER (NOT kept))::INT AS years_landed,
    (greatest(end_year - start_year, 0) - count(DISTINCT slice_year))::INT AS years_absent,
    count(slice_year) AS loaded_rows,
    coalesce(sum(len(title_tokens)), 0)::BIGINT AS title_tokens,
    coalesce(sum(len(summary_tokens)), 0)::BIGINT AS summary_tokens
FROM load_plan LEFT JOIN loaded USING (domain)
GROUP BY domain, start_year, end_year

SELECT
    paper_key, version, updated AS valid_from, lead(updated) OVER history AS valid_to,
    lead(version) OVER history IS NULL AS is_current,
    row_number() OVER history > 1 AND title IS DISTINCT FROM lag(title) OVER history
        AS title_changed,
    row_number() OVER history > 1 AND summary IS DISTINCT FROM lag(summary) OVER history
        AS summary_changed,
    delivered AS deliveries
FROM (
    SELECT *, count(*) OVER same_version AS delivered
    FROM deliveries
    WINDOW same_version AS (PARTITION BY paper_key, version)
    QUALIFY delivery_id = max(delivery_id) OVER same_version
)
WINDOW history AS (PARTITION BY paper_key ORDER BY version)

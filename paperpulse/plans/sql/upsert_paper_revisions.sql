WITH target AS (
    SELECT * FROM paper_rows WHERE id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY paper_key ORDER BY version DESC, domain, submission_date, title, summary
    ) = 1
),
candidates AS (
    SELECT paper_key, version, 'kept' AS action, submission_date, title, summary FROM target
    UNION ALL
    SELECT
        paper_key, version, if(paper_key IN (SELECT paper_key FROM target), 'updated', 'inserted'),
        submission_date, title, summary
    FROM newest_versions
)
SELECT * FROM candidates
QUALIFY row_number() OVER (PARTITION BY paper_key ORDER BY version DESC, action != 'kept') = 1

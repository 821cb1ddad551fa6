WITH old_state AS (
    SELECT paper_key, version, year, title_tokens FROM paper_rows WHERE id IS NOT NULL
),
accepted AS (
    SELECT paper_key, version, year, title_tokens FROM newest_versions e
    WHERE NOT EXISTS (
        SELECT 1 FROM old_state o WHERE o.paper_key = e.paper_key AND o.version >= e.version
    )
),
states AS (
    SELECT 'old' AS state, * FROM old_state
    UNION ALL SELECT 'new', * FROM old_state WHERE paper_key NOT IN (SELECT paper_key FROM accepted)
    UNION ALL SELECT 'new', * FROM accepted
)
SELECT
    word, year,
    count(DISTINCT paper_key) FILTER (state = 'old') AS old_count,
    count(DISTINCT paper_key) FILTER (state = 'new') AS new_count
FROM states, unnest(title_tokens) words(word)
WHERE year IS NOT NULL
GROUP BY word, year
HAVING old_count != new_count

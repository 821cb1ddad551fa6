WITH shares AS (
    SELECT
        term, month,
        count(DISTINCT id) FILTER (list_contains(summary_terms, term)) / count(DISTINCT id) AS share
    FROM dated_rows, watched GROUP BY ALL
),
splits AS (
    SELECT
        term, cut.month AS change_month,
        avg(s.share) FILTER (s.month < cut.month) AS share_before,
        avg(s.share) FILTER (s.month >= cut.month) AS share_after,
        count(*) FILTER (s.month < cut.month) AS n_before,
        count(*) FILTER (s.month >= cut.month) AS n_after,
        n_before * var_pop(s.share) FILTER (s.month < cut.month)
        + n_after * var_pop(s.share) FILTER (s.month >= cut.month) AS deviation
    FROM shares cut JOIN shares s USING (term)
    GROUP BY term, cut.month
    HAVING n_before >= 12 AND n_after >= 12 AND max(s.share) > 0
    QUALIFY deviation <= min(deviation) OVER (PARTITION BY term) + 1e-12
)
SELECT term, change_month, share_before, share_after
FROM splits
QUALIFY change_month = min(change_month) OVER (PARTITION BY term)

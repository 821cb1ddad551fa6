WITH members AS (
    SELECT 'domain_year' AS level, domain AS name, year, id, domain FROM dated_rows
    UNION ALL SELECT 'domain', domain, NULL, id, domain FROM dated_rows
    UNION ALL SELECT 'family_year', family, year, id, domain FROM dated_family_rows
    UNION ALL SELECT 'family', family, NULL, id, domain FROM dated_family_rows
    UNION ALL SELECT 'year', NULL, year, id, domain FROM dated_rows
    UNION ALL SELECT 'all', NULL, NULL, id, domain FROM dated_rows
)
SELECT
    level, name, year, sum(copies)::BIGINT AS row_count, count(*) AS papers,
    count(*) FILTER (domains > 1) AS cross_listed
FROM (
    SELECT level, name, year, id, count(*) AS copies, count(DISTINCT domain) AS domains
    FROM members
    GROUP BY ALL
)
GROUP BY ALL

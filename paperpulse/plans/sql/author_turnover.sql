WITH anywhere AS (SELECT DISTINCT domain, year, unnest(author) AS name FROM dated_rows),
here AS (SELECT DISTINCT family, year, unnest(author) AS name FROM dated_family_rows),
histories AS (
    SELECT
        family, year,
        NOT EXISTS (
            FROM here e WHERE e.family = h.family AND e.name = h.name AND e.year < h.year
        ) AS is_new,
        EXISTS (
            FROM here e WHERE e.family = h.family AND e.name = h.name AND e.year = h.year - 1
        ) AS carries_on,
        EXISTS (
            FROM anywhere e
            WHERE e.name = h.name AND e.year < h.year
                AND NOT starts_with(
                    translate(e.domain, '-.', '__'), translate(h.family, '-.', '__')
                )
        ) AS was_outside
    FROM here h
    WHERE name IS NOT NULL
)
SELECT
    family, year, count(*) AS active,
    count(*) FILTER (is_new) AS newcomers,
    count(*) FILTER (carries_on) AS continuing,
    count(*) FILTER (NOT is_new AND NOT carries_on) AS returned,
    count(*) FILTER (is_new AND was_outside) AS from_elsewhere
FROM histories
GROUP BY ALL

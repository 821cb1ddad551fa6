WITH names AS (
    SELECT
        id, name, array_to_string(words, ' ') AS form, [words[1][1], words[-1]] AS signature,
        regexp_full_match(words[1], '\pL\.') AS is_short
    FROM (
        SELECT id, author AS name, regexp_extract_all(lower(author), '[^\x09-\x0d ]+') AS words
        FROM authorships
    )
    WHERE len(words) > 0
), teams AS (
    SELECT id, list(DISTINCT signature) AS team FROM names GROUP BY id
), candidates AS (
    SELECT signature, form AS candidate, list(DISTINCT companion) AS seen
    FROM names JOIN teams USING (id), unnest(team) members(companion)
    WHERE NOT is_short AND signature IN (SELECT signature FROM names WHERE is_short)
    GROUP BY ALL
), best AS (
    SELECT id, name, count(*) AS tied, min(candidate) AS candidate
    FROM (
        SELECT id, name, candidate, len(list_intersect(team, seen)) - 1 AS support
        FROM names JOIN teams USING (id) JOIN candidates USING (signature)
        WHERE is_short
        QUALIFY support = max(support) OVER (PARTITION BY id, name)
    )
    GROUP BY ALL
)
SELECT
    id, name, if(tied = 1, candidate, form) AS author,
    CASE
        WHEN NOT is_short THEN 'full'
        WHEN tied IS NULL THEN 'unmatched'
        WHEN tied = 1 THEN 'resolved'
        ELSE 'ambiguous'
    END AS outcome
FROM names LEFT JOIN best USING (id, name)

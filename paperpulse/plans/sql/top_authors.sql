WITH teams AS (
    SELECT
        family, id, name, bool_or(name = author[1]) AS leads,
        count(*) OVER (PARTITION BY family, id) AS size
    FROM family_rows, unnest(author) names(name)
    WHERE id IS NOT NULL AND name IS NOT NULL
    GROUP BY family, id, name
),
output AS (
    SELECT
        family, name AS author, count(*) AS papers, sum(1 / size) AS credit,
        count(*) FILTER (leads) AS first_authored
    FROM teams GROUP BY ALL
)
SELECT
    family,
    (row_number() OVER (
        PARTITION BY family ORDER BY round(credit, 9) DESC, papers DESC, author
    ))::INT AS rank,
    author, papers, credit, first_authored
FROM output
QUALIFY rank <= 20

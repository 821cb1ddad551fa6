WITH pairs AS (
    SELECT a.author, b.author AS other, count(*) AS shared
    FROM authorships a JOIN authorships b USING (id)
    WHERE a.author != b.author
    GROUP BY ALL
)
SELECT
    author, papers, count(other) AS coauthors,
    first(other ORDER BY shared DESC, other) AS closest, coalesce(max(shared), 0) AS shared_papers
FROM (SELECT author, count(*) AS papers FROM authorships GROUP BY author)
LEFT JOIN pairs USING (author)
GROUP BY author, papers

WITH has AS (
    SELECT *, count(*) OVER (PARTITION BY term) AS papers
    FROM (
        SELECT DISTINCT id, kind, term FROM occurrences WHERE field = 'summary' AND id IS NOT NULL
    )
),
pairs AS (
    SELECT
        t.term, w.term AS word, count(*) AS together,
        together / (t.papers + w.papers - together) AS jaccard
    FROM has t JOIN watched USING (term) JOIN has w USING (id)
    WHERE w.kind = 'word' AND NOT list_contains(string_split(t.term, ' '), w.term)
    GROUP BY t.term, w.term, t.papers, w.papers
)
SELECT
    term, (row_number() OVER (PARTITION BY term ORDER BY jaccard DESC, word))::INT AS rank,
    word, together, jaccard
FROM pairs
WHERE together >= 2
QUALIFY rank <= 10

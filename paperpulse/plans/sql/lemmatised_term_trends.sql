WITH mentions AS (
    SELECT term, year, id, 'exact' AS way
    FROM dated_rows JOIN watched ON list_contains(summary_terms, term)
    UNION ALL
    SELECT term, year, id, 'lemma'
    FROM dated_rows JOIN lemmatised_texts s ON s.text = summary,
        watched JOIN lemmatised_texts t ON t.text = term
    WHERE list_contains(s.tokens || s.bigrams, array_to_string(t.tokens, ' '))
)
SELECT
    term, year,
    count(DISTINCT id) FILTER (way = 'exact') AS exact_papers,
    count(DISTINCT id) FILTER (way = 'lemma') AS lemma_papers
FROM mentions
GROUP BY ALL

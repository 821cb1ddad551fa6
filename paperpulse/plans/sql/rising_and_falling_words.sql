WITH words AS (
    SELECT family, term, count(DISTINCT id) AS all_papers
    FROM family_occurrences
    WHERE field = 'summary' AND kind = 'word' AND id IS NOT NULL AND year IS NOT NULL
    GROUP BY ALL
),
slopes AS (
    SELECT family, term, all_papers, regr_slope(coalesce(papers, 0) / total, year) AS slope
    FROM words JOIN family_years USING (family)
    LEFT JOIN (SELECT * FROM family_term_years WHERE field = 'summary') USING (family, term, year)
    GROUP BY ALL HAVING count(*) >= 3
)
SELECT
    family, if(slope > 0, 'rising', 'falling') AS direction,
    (row_number() OVER (
        PARTITION BY family, direction ORDER BY abs(round(slope, 9)) DESC, term
    ))::INT AS rank,
    term AS word, slope, all_papers AS papers
FROM slopes
WHERE round(slope, 9) != 0
QUALIFY rank <= 20

SELECT
    window_start,
    (row_number() OVER (PARTITION BY window_start ORDER BY papers DESC, word))::INT AS rank,
    word, papers
FROM (
    SELECT week_start - 7 * back::INT AS window_start, word, count(DISTINCT entry_id) AS papers
    FROM deliveries, unnest(title_tokens) words(word), range(4) weeks(back)
    WHERE updated IS NOT NULL
    GROUP BY ALL
)
QUALIFY rank <= 20

-- Definitions that the statements in the sql folders share.
WITH
stop_lists AS (
    SELECT
        coalesce(list(word) FILTER (list_name = 'basic'), []) AS basic,
        coalesce(list(word) FILTER (list_name = 'extended'), []) AS extended
    FROM stop_words
),
texts AS (
    SELECT title AS text FROM papers
    UNION SELECT summary FROM papers
    UNION SELECT title FROM feed_entries
    UNION SELECT summary FROM feed_entries
    UNION SELECT term FROM watch_terms
),
plain_texts AS (
    SELECT
        text, tokens, [tokens[i] || ' ' || tokens[i + 1] FOR i IN range(1, len(tokens))] AS bigrams
    FROM (
        SELECT text, list_filter(
            regexp_extract_all(
                regexp_replace(lower(coalesce(text, '')), '[^a-z\x09-\x0d ]', '', 'g'), '[a-z]{2,}'
            ),
            lambda word: NOT list_contains(basic, word)
        ) AS tokens
        FROM texts, stop_lists
    )
),
text_words AS (
    SELECT text, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM (
        SELECT text, regexp_extract_all(replace(lower(text), 'n''t', ' not'), '[\pL0-9-]+') AS words
        FROM texts
    )
),
lemmatised_texts AS (
    SELECT
        text, tokens, [tokens[i] || ' ' || tokens[i + 1] FOR i IN range(1, len(tokens))] AS bigrams
    FROM (
        SELECT text, coalesce(kept, []) AS tokens
        FROM texts LEFT JOIN (
            SELECT text, list(coalesce(lemma, word) ORDER BY place) AS kept
            FROM text_words LEFT JOIN lemmas ON form = word
            WHERE regexp_full_match(word, '\pL+')
                AND word NOT IN (SELECT word FROM stop_words WHERE list_name = 'extended')
            GROUP BY text
        ) USING (text)
    )
),
scored_texts AS (
    SELECT text, coalesce(mean, 0) AS score
    FROM texts LEFT JOIN (
        SELECT text, avg(
            CASE WHEN modified THEN greatest(-1, least(1, polarity * factor)) ELSE polarity END
            * CASE
                WHEN one_back IN ('no', 'not', 'never') THEN -0.5
                WHEN modified AND two_back IN ('no', 'not', 'never') THEN -0.5
                ELSE 1
            END
        ) AS mean
        FROM (
            SELECT
                text, polarity, is_modifier,
                lag(is_modifier) OVER reading AS modified,
                lag(intensity) OVER reading AS factor,
                lag(word) OVER reading AS one_back,
                lag(word, 2) OVER reading AS two_back,
                lead(polarity) OVER reading AS next_polarity
            FROM text_words LEFT JOIN sentiment_lexicon USING (word)
            WINDOW reading AS (PARTITION BY text ORDER BY place)
        )
        WHERE polarity IS NOT NULL AND NOT (is_modifier AND next_polarity IS NOT NULL)
        GROUP BY text
    ) USING (text)
),
paper_rows AS (
    SELECT
        papers.*,
        year(submission_date)::INT AS year,
        strftime(submission_date, '%Y-%m') AS month,
        regexp_replace(id, 'v[0-9]+$', '') AS paper_key,
        ('0' || regexp_extract(id, 'v([0-9]+)$', 1))::INT AS version,
        t.tokens AS title_tokens, t.bigrams AS title_bigrams,
        s.tokens AS summary_tokens, s.bigrams AS summary_bigrams,
        s.tokens || s.bigrams AS summary_terms
    FROM papers
    JOIN plain_texts t ON t.text IS NOT DISTINCT FROM title
    JOIN plain_texts s ON s.text IS NOT DISTINCT FROM summary
),
dated_rows AS (SELECT * FROM paper_rows WHERE id IS NOT NULL AND submission_date IS NOT NULL),
family_rows AS (
    SELECT * FROM paper_rows
    JOIN families ON starts_with(translate(domain, '-.', '__'), translate(family, '-.', '__'))
),
dated_family_rows AS (
    SELECT * FROM family_rows WHERE id IS NOT NULL AND submission_date IS NOT NULL
),
family_years AS (
    SELECT family, year, count(DISTINCT id) AS total FROM dated_family_rows GROUP BY ALL
),
occurrences AS (
    SELECT
        domain, id, submission_date, 'title' AS field, 'word' AS kind, unnest(title_tokens) AS term
    FROM paper_rows
    UNION ALL SELECT domain, id, submission_date, 'title', 'bigram', unnest(title_bigrams)
    FROM paper_rows
    UNION ALL SELECT domain, id, submission_date, 'summary', 'word', unnest(summary_tokens)
    FROM paper_rows
    UNION ALL SELECT domain, id, submission_date, 'summary', 'bigram', unnest(summary_bigrams)
    FROM paper_rows
),
family_occurrences AS (
    SELECT *, year(submission_date)::INT AS year FROM occurrences
    JOIN families ON starts_with(translate(domain, '-.', '__'), translate(family, '-.', '__'))
),
family_term_years AS (
    SELECT family, field, kind, term, year, count(DISTINCT id) AS papers, count(*) AS occurrences
    FROM family_occurrences
    WHERE id IS NOT NULL AND year IS NOT NULL
    GROUP BY ALL
),
watched AS (SELECT DISTINCT term FROM watch_terms WHERE term IS NOT NULL),
watched_shares AS (
    SELECT
        family, term, year, coalesce(c.papers, 0) AS papers, total,
        coalesce(c.papers, 0) / total AS share
    FROM (SELECT * FROM family_years, watched)
    LEFT JOIN (SELECT * FROM family_term_years WHERE field = 'summary') c USING (family, term, year)
),
default_terms(term) AS (
    VALUES ('collision'), ('decay'), ('search'), ('higgs boson'), ('machine learning'),
    ('dark matter')
),
default_trends AS (
    SELECT
        family, field, kind, term, strftime(submission_date, '%Y') AS year,
        count(DISTINCT id) AS count
    FROM family_occurrences JOIN default_terms USING (term)
    GROUP BY 1, 2, 3, 4, 5
),
top_terms AS (
    SELECT
        *,
        100 * count / sum(count) OVER chart AS share_pct,
        (row_number() OVER (chart ORDER BY count DESC, term DESC))::INT AS rank,
        rank > 6 AND count(*) OVER chart > 7 AS is_other
    FROM (
        SELECT family, field, kind, term, count(DISTINCT id) AS count
        FROM family_occurrences
        WHERE id IS NOT NULL
        GROUP BY 1, 2, 3, 4
        QUALIFY row_number() OVER (PARTITION BY family, field, kind ORDER BY count DESC, term) <= 20
    )
    WINDOW chart AS (PARTITION BY family, field, kind)
),
monthly_reports AS (
    SELECT family, 'papers_per_month' AS report, month, count(DISTINCT id)::DOUBLE AS value
    FROM family_rows GROUP BY ALL
    UNION ALL
    SELECT family, 'avg_title_length', month, avg(len(string_split(title, ' ')))
    FROM (SELECT DISTINCT family, id, submission_date, month, title FROM family_rows) GROUP BY ALL
    UNION ALL
    SELECT family, 'avg_summary_length', month, avg(len(string_split(summary, ' ')))
    FROM (SELECT DISTINCT family, id, submission_date, month, summary FROM family_rows) GROUP BY ALL
    UNION ALL
    SELECT family, 'avg_authors', month, avg(len(author))
    FROM (SELECT DISTINCT family, id, submission_date, month, author FROM family_rows) GROUP BY ALL
),
published_reports AS (
    SELECT family, report, month AS period, NULL::VARCHAR AS term, value FROM monthly_reports
    UNION ALL
    SELECT family, 'top_' || kind || 's_' || field, NULL, term, count FROM top_terms
    UNION ALL
    SELECT family, kind || '_trends', year, term, count
    FROM default_trends
    WHERE (kind, field) IN (('word', 'title'), ('bigram', 'summary'))
),
monthly_points AS (
    SELECT *, ((month || '-01')::DATE - DATE '1970-01-01')::DOUBLE AS x
    FROM monthly_reports
    WHERE month IS NOT NULL AND value IS NOT NULL
),
monthly_lines AS (
    SELECT
        * EXCLUDE (squares, v, z),
        -- Student's t at 0.975: tabulated up to 30 degrees of freedom, and a series beyond.
        CASE WHEN v > 0 THEN sqrt(squares / v) * coalesce(
            [
                12.706204736, 4.302652730, 3.182446305, 2.776445105, 2.570581836, 2.446911851,
                2.364624252, 2.306004135, 2.262157163, 2.228138852, 2.200985160, 2.178812830,
                2.160368656, 2.144786688, 2.131449546, 2.119905299, 2.109815578, 2.100922040,
                2.093024054, 2.085963447, 2.079613845, 2.073873068, 2.068657610, 2.063898562,
                2.059538553, 2.055529439, 2.051830516, 2.048407142, 2.045229642, 2.042272456
            ][v],
            z + (z ^ 3 + z) / (4 * v) + (5 * z ^ 5 + 16 * z ^ 3 + 3 * z) / (96 * v ^ 2)
            + (3 * z ^ 7 + 19 * z ^ 5 + 17 * z ^ 3 - 15 * z) / (384 * v ^ 3)
            + (79 * z ^ 9 + 776 * z ^ 7 + 1482 * z ^ 5 - 1920 * z ^ 3 - 945 * z) / (92160 * v ^ 4)
            + (27 * z ^ 11 + 339 * z ^ 9 + 930 * z ^ 7 - 1782 * z ^ 5 - 765 * z ^ 3 + 17955 * z)
            / (368640 * v ^ 5)
        ) END AS margin
    FROM (
        SELECT
            line.*, sum((value - intercept - slope * x) ^ 2) AS squares,
            n - 2 AS v, 1.959963984540054::DOUBLE AS z
        FROM (
            SELECT
                family, report, count(*) AS n, min(x) AS first_x, max(x) AS last_x,
                avg(x) AS mean_x,
                regr_sxx(value, x) AS sxx, regr_slope(value, x) AS slope,
                regr_intercept(value, x) AS intercept
            FROM monthly_points GROUP BY ALL HAVING count(*) >= 2
        ) line
        JOIN monthly_points USING (family, report)
        GROUP BY ALL
    )
),
monthly_trends AS (
    SELECT family, report, month, value, slope, fit, fit - half AS band_low, fit + half AS band_high
    FROM monthly_reports LEFT JOIN (
        SELECT
            family, report, month, slope, intercept + slope * x AS fit,
            margin * sqrt(1 / n + (x - mean_x) ^ 2 / sxx) AS half
        FROM monthly_points JOIN monthly_lines USING (family, report)
    ) USING (family, report, month)
),
domain_months AS (
    SELECT
        domain, strftime(submission_date, '%Y-%m') AS month,
        count(*) AS row_count, count(DISTINCT id) AS papers,
        avg(len(string_split(title, ' '))) AS avg_title_words,
        avg(len(string_split(summary, ' '))) AS avg_summary_words,
        avg(len(author)) AS avg_authors
    FROM papers GROUP BY ALL
),
authorships AS (
    SELECT DISTINCT id, name AS author
    FROM papers, unnest(author) names(name)
    WHERE id IS NOT NULL AND name IS NOT NULL
),
deliveries AS (
    SELECT
        e.*,
        make_timestamp(epoch_us(published))::DATE AS submission_date,
        year(submission_date)::INT AS year,
        date_trunc('week', make_timestamp(epoch_us(updated)))::DATE AS week_start,
        [a.name FOR a IN authors] AS author,
        regexp_replace(entry_id, 'v[0-9]+$', '') AS paper_key,
        ('0' || regexp_extract(entry_id, 'v([0-9]+)$', 1))::INT AS version,
        t.tokens AS title_tokens, s.tokens AS summary_tokens, s.tokens || s.bigrams AS summary_terms
    FROM (SELECT DISTINCT * FROM feed_entries) e
    JOIN plain_texts t ON t.text IS NOT DISTINCT FROM title
    JOIN plain_texts s ON s.text IS NOT DISTINCT FROM summary
),
latest_entries AS (
    SELECT * FROM deliveries QUALIFY delivery_id = max(delivery_id) OVER (PARTITION BY entry_id)
),
newest_versions AS (
    SELECT * FROM deliveries
    QUALIFY row_number() OVER (PARTITION BY paper_key ORDER BY version DESC, delivery_id DESC) = 1
),
planned_entries AS (
    SELECT * FROM latest_entries
    JOIN load_plan ON list_contains(categories, domain) AND year >= start_year AND year < end_year
),
missing_entries AS (
    SELECT * FROM planned_entries e
    WHERE NOT EXISTS (SELECT 1 FROM papers p WHERE p.domain = e.domain AND p.slice_year = e.year)
    QUALIFY row_number() OVER (
        PARTITION BY domain, year, month(submission_date) ORDER BY published DESC, entry_id
    ) <= 10000
),
planned_rows AS (
    SELECT * FROM paper_rows JOIN load_plan USING (domain)
    WHERE slice_year >= start_year AND slice_year < end_year
)

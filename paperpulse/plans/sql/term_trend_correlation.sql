SELECT
    family, a.term AS term_a, b.term AS term_b, count(*)::INT AS years,
    CASE
        WHEN count(*) >= 3 AND min(a.share) < max(a.share) AND min(b.share) < max(b.share)
        THEN corr(a.share, b.share)
    END AS correlation
FROM watched_shares a JOIN watched_shares b USING (family, year)
WHERE a.term < b.term
GROUP BY family, a.term, b.term
HAVING max(a.papers) > 0 AND max(b.papers) > 0

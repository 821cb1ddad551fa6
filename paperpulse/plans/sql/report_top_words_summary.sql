SELECT family, term AS word, count, share_pct, rank, is_other
FROM top_terms
WHERE field = 'summary' AND kind = 'word'

SELECT family, term AS bigram, count, share_pct, rank, is_other
FROM top_terms
WHERE field = 'summary' AND kind = 'bigram'

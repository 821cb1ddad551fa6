SELECT family, year, term AS word, count FROM default_trends WHERE field = 'title' AND kind = 'word'

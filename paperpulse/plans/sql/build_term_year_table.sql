SELECT family, field, term, year, papers, occurrences
FROM family_term_years JOIN families USING (family)
WHERE offered

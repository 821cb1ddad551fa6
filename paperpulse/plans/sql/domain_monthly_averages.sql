SELECT * FROM domain_months

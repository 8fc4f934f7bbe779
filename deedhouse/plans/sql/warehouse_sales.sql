SELECT s.*, l.region
FROM ${clean_transactions} s
LEFT JOIN (SELECT DISTINCT code_departement, region FROM ${dim_location}) l USING (code_departement)

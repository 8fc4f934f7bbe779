WITH homes AS (FROM ${home_sales})
SELECT code_departement, type_local, month_start, count(*) AS sales_12m,
       quantile_cont(prix_m2, 0.5) AS median_eur_m2_12m
FROM (SELECT DISTINCT code_departement, type_local, make_date(year, month, 1) AS month_start FROM homes)
JOIN homes USING (code_departement, type_local)
WHERE date_diff('month', date_mutation, month_start) BETWEEN 0 AND 11
GROUP BY ALL

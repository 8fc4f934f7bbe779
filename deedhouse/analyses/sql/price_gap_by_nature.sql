WITH homes AS (FROM ${home_sales}),
markets AS (
    SELECT code_commune, year, type_local, quantile_cont(prix_m2, 0.5) AS benchmark
    FROM homes
    WHERE nature_mutation = 'Vente'
    GROUP BY ALL
    HAVING count(*) >= 3
)
SELECT code_departement, year, nature_mutation, count(*) AS sales,
       quantile_cont(prix_m2 / benchmark, 0.5) AS median_ratio
FROM homes
JOIN markets USING (code_commune, year, type_local)
WHERE nature_mutation <> 'Vente'
GROUP BY ALL

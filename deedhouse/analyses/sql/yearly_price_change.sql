WITH years AS (
    SELECT code_departement, type_local, year, count(*) AS sales, quantile_cont(prix_m2, 0.5) AS median_eur_m2
    FROM ${home_sales}
    GROUP BY ALL
)
SELECT y.*, y.median_eur_m2 / earlier.median_eur_m2 AS price_ratio, y.sales / earlier.sales AS volume_ratio
FROM years y
LEFT JOIN years earlier
    ON y.code_departement = earlier.code_departement AND y.type_local = earlier.type_local
   AND y.year = earlier.year + 1

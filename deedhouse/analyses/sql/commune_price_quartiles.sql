SELECT code_commune, year, type_local, count(*) AS sales, quantile_cont(prix_m2, 0.25) AS q1_eur_m2,
       quantile_cont(prix_m2, 0.5) AS median_eur_m2, quantile_cont(prix_m2, 0.75) AS q3_eur_m2,
       quantile_cont(valeur_fonciere, 0.5) AS median_price_eur
FROM ${home_sales}
GROUP BY ALL
HAVING sales >= 3

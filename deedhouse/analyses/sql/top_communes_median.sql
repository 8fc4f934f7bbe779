SELECT nom_commune, quantile_cont(prix_m2, 0.5) AS median_eur_m2, count(*) AS sales
FROM ${fact_transactions}
JOIN ${dim_location} USING (location_sk)
WHERE prix_m2 BETWEEN 100 AND 50000
GROUP BY nom_commune
HAVING sales >= 3
ORDER BY median_eur_m2 DESC, nom_commune
LIMIT 10

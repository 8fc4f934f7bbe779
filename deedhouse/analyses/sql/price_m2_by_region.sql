SELECT region, round(avg(prix_m2)) AS avg_eur_m2
FROM ${fact_transactions}
JOIN ${dim_location} USING (location_sk)
GROUP BY region
ORDER BY avg_eur_m2 DESC, region

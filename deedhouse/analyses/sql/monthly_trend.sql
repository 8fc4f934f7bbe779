SELECT year, month, count(*) AS sales, sum(valeur_fonciere) AS total_eur
FROM ${sales}
WHERE year = 2023
GROUP BY ALL
ORDER BY month

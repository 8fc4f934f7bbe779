SELECT region, year(full_date)::INTEGER AS year, quarter, is_residential, count(*) AS sales,
       sum(valeur_fonciere) AS total_eur, round(avg(prix_m2)) AS avg_eur_m2
FROM ${star_join}
GROUP BY ALL

SELECT type_local, isodow(date_mutation) IN (6, 7) AS is_weekend, round(avg(prix_m2)) AS avg_eur_m2,
       count(*) AS sales
FROM ${sales}
WHERE type_local IN ('Maison', 'Appartement') AND date_mutation IS NOT NULL
GROUP BY ALL

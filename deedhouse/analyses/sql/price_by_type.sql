SELECT type_local, count(*) AS sales, round(avg(valeur_fonciere)) AS avg_price_eur
FROM ${sales}
WHERE type_local IN ('Maison', 'Appartement')
GROUP BY type_local

SELECT CASE grouping(region, code_departement, code_commune)
           WHEN 0 THEN 'commune' WHEN 1 THEN 'departement' WHEN 3 THEN 'region' ELSE 'national' END AS level,
       year, region, code_departement, code_commune,
       count(*) AS sales, sum(valeur_fonciere) AS total_eur, avg(prix_m2) AS avg_eur_m2
FROM (
    SELECT s.*, if(code_departement IS NULL, NULL, coalesce(region_name, 'Other')) AS region
    FROM ${sales} s
    LEFT JOIN departement_regions USING (code_departement)
    WHERE date_mutation IS NOT NULL
)
GROUP BY year, ROLLUP (region, code_departement, code_commune)

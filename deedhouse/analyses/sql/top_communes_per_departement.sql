WITH communes AS (
    SELECT code_departement, year, code_commune, first(nom_commune ORDER BY votes DESC, nom_commune) AS nom_commune,
           quantile_cont(prix_m2, 0.5) AS median_eur_m2, count(*) AS sales
    FROM (
        SELECT *, count(nom_commune) OVER (PARTITION BY code_departement, year, code_commune, nom_commune) AS votes
        FROM ${home_sales}
    )
    GROUP BY code_departement, year, code_commune
    HAVING sales >= 3
)
SELECT code_departement, year,
       (row_number() OVER (PARTITION BY code_departement, year
                           ORDER BY median_eur_m2 DESC, code_commune))::INTEGER AS place,
       code_commune, nom_commune, median_eur_m2, sales
FROM communes
QUALIFY place <= 10

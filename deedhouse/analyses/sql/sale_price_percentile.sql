SELECT id_mutation, numero_disposition, code_commune, year, type_local, prix_m2,
       count(*) OVER (PARTITION BY year, type_local, code_commune) AS local_peers,
       cume_dist() OVER (PARTITION BY year, type_local, code_commune ORDER BY prix_m2) AS local_percentile,
       cume_dist() OVER (PARTITION BY year, type_local ORDER BY prix_m2) AS national_percentile
FROM ${home_sales}

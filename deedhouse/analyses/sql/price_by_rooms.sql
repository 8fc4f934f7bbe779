SELECT code_departement, type_local,
       CASE WHEN coalesce(nombre_pieces_principales, 0) < 1 THEN 'unknown'
            WHEN nombre_pieces_principales > 5 THEN '6+'
            ELSE nombre_pieces_principales::VARCHAR END AS rooms,
       count(*) AS sales, count(*) / sum(count(*)) OVER (PARTITION BY code_departement, type_local) AS share,
       quantile_cont(valeur_fonciere, 0.5) AS median_price_eur,
       quantile_cont(surface_reelle_bati, 0.5) AS median_area_m2, quantile_cont(prix_m2, 0.5) AS median_eur_m2
FROM ${home_sales}
GROUP BY code_departement, type_local, rooms

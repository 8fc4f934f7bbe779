SELECT floor(longitude * 100)::INTEGER AS cell_x, floor(latitude * 100)::INTEGER AS cell_y, type_local,
       count(*) AS sales, quantile_cont(prix_m2, 0.5) AS median_eur_m2
FROM ${located_home_sales}
GROUP BY ALL
HAVING sales >= 3

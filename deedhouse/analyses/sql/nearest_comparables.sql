WITH homes AS (
    SELECT *, row_number() OVER (ORDER BY id_mutation, numero_disposition) AS key_order FROM ${located_home_sales}
), nearest AS (
    -- A hundredth of a degree of latitude is over 1,100 metres, so the band loses no candidate.
    SELECT h.key_order, c.prix_m2 AS neighbour_eur_m2,
           2 * 6371000 * asin(least(1, sqrt(
               sin(radians(c.latitude - h.latitude) / 2) ** 2
               + cos(radians(h.latitude)) * cos(radians(c.latitude)) * sin(radians(c.longitude - h.longitude) / 2) ** 2
           ))) AS distance_m
    FROM homes h
    JOIN homes c
        ON h.year = c.year AND h.type_local = c.type_local AND h.key_order <> c.key_order
       AND c.latitude BETWEEN h.latitude - 0.01 AND h.latitude + 0.01
    WHERE distance_m <= 1000
    QUALIFY row_number() OVER (PARTITION BY h.key_order ORDER BY distance_m, c.key_order) <= 5
)
SELECT id_mutation, numero_disposition, prix_m2, count(distance_m)::INTEGER AS neighbours,
       max(distance_m) AS farthest_m, avg(neighbour_eur_m2) AS avg_eur_m2
FROM homes
LEFT JOIN nearest USING (key_order)
GROUP BY ALL

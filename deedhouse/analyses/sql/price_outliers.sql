SELECT id_mutation, numero_disposition, code_commune, type_local, prix_m2,
       q1 - 1.5 * (q3 - q1) AS low_fence, q3 + 1.5 * (q3 - q1) AS high_fence,
       if(prix_m2 < low_fence, 'low', 'high') AS side
FROM (
    SELECT *, count(*) OVER market AS peers, quantile_cont(prix_m2, 0.25) OVER market AS q1,
           quantile_cont(prix_m2, 0.75) OVER market AS q3
    FROM ${sales}
    WHERE type_local IN ('Maison', 'Appartement') AND code_commune IS NOT NULL AND prix_m2 IS NOT NULL
    WINDOW market AS (PARTITION BY code_commune, type_local)
)
WHERE peers >= 10 AND prix_m2 NOT BETWEEN low_fence AND high_fence

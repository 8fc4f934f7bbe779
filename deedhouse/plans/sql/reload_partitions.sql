WITH reissued AS (FROM ${reissued_sales}),
reloaded AS (
    FROM reissued
    UNION ALL
    FROM ${clean_transactions} s
    WHERE NOT EXISTS (FROM reissued r WHERE r.year = s.year AND r.code_departement = s.code_departement)
      AND NOT EXISTS (
          FROM reissued r
          WHERE r.year IS NOT DISTINCT FROM s.year
            AND r.code_departement IS NOT DISTINCT FROM s.code_departement
            AND r.id_mutation IS NOT DISTINCT FROM s.id_mutation
            AND r.numero_disposition IS NOT DISTINCT FROM s.numero_disposition
      )
)
SELECT id_mutation, numero_disposition, year, code_departement, date_mutation AS full_date,
       CASE WHEN s.code_postal IS NOT NULL THEN s.code_commune END AS code_commune,
       CASE WHEN s.code_commune IS NOT NULL THEN s.code_postal END AS code_postal,
       type_local, valeur_fonciere, prix_m2
FROM reloaded s

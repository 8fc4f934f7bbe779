WITH every_sale AS (
    SELECT 1 AS precedence, * FROM ${clean_transactions}
    UNION ALL BY NAME
    SELECT 2 AS precedence, * FROM ${reissued_sales}
), locations AS (
    SELECT *, row_number() OVER (
        ORDER BY code_commune NULLS FIRST, code_postal NULLS FIRST, nom_commune NULLS FIRST, code_departement NULLS FIRST
    ) AS number
    FROM (SELECT DISTINCT code_commune, code_postal, nom_commune, code_departement FROM every_sale)
), location_keys AS (
    SELECT code_commune, code_postal, min(number) AS location_sk FROM locations GROUP BY ALL
), type_keys AS (
    SELECT type_local, row_number() OVER (ORDER BY type_local) AS property_type_sk
    FROM (SELECT DISTINCT type_local FROM every_sale WHERE type_local IS NOT NULL)
)
SELECT id_mutation, numero_disposition,
       (year(date_mutation) * 10000 + month(date_mutation) * 100 + day(date_mutation))::INTEGER AS date_sk,
       location_sk, property_type_sk, nature_mutation, valeur_fonciere, surface_reelle_bati,
       nombre_pieces_principales, prix_m2, year, code_departement
FROM every_sale
LEFT JOIN location_keys USING (code_commune, code_postal)
LEFT JOIN type_keys USING (type_local)
QUALIFY precedence = max(precedence) OVER (PARTITION BY id_mutation, numero_disposition)

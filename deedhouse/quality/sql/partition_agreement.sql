-- What reconcile_partitions returns but for its checksums, by comparing the contents themselves.
WITH sides AS (
    SELECT true AS is_stored, * FROM ${clean_transactions}
    UNION ALL BY NAME
    SELECT false AS is_stored, * EXCLUDE (action) FROM ${upsert_reissued_sales}
), contents AS (
    SELECT year, code_departement, count(*) FILTER (is_stored) AS here, count(*) FILTER (NOT is_stored) AS there
    FROM sides
    GROUP BY year, code_departement, id_mutation, numero_disposition, date_mutation, nature_mutation, valeur_fonciere,
             surface_reelle_bati, nombre_pieces_principales, prix_m2, type_local,
             if(code_postal IS NULL, NULL, code_commune), if(code_commune IS NULL, NULL, code_postal)
)
SELECT year, code_departement, sum(here)::BIGINT AS stored_rows, sum(there)::BIGINT AS source_rows,
       CASE WHEN stored_rows = 0 THEN 'missing'
            WHEN source_rows = 0 THEN 'orphaned'
            WHEN bool_and(here = there) THEN 'current'
            ELSE 'stale' END AS status
FROM contents
GROUP BY year, code_departement

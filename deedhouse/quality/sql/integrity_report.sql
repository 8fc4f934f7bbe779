WITH source_checks AS (
    SELECT count(*) FILTER (NOT priced) AS bad_price,
           count(*) FILTER (type_local IN ('Maison', 'Appartement') AND coalesce(surface_reelle_bati, 0) <= 0)
               AS residential_without_area,
           count(*) - count(DISTINCT (id_mutation, numero_disposition)) AS repeated_key
    FROM ${typed_rows}
), warehouse_checks AS (
    SELECT count(*) FILTER (coalesce(valeur_fonciere, 0) <= 0) AS bad_price,
           count(*) FILTER (is_residential AND coalesce(surface_reelle_bati, 0) <= 0) AS residential_without_area,
           count(*) - count(DISTINCT (id_mutation, numero_disposition)) AS repeated_key,
           count(*) FILTER (prix_m2 <= 0) AS non_positive_prix_m2,
           count(*) - count(f.date_sk) AS null_date_sk,
           count(*) - count(f.location_sk) AS null_location_sk,
           count(*) - count(f.property_type_sk) AS null_property_type_sk,
           count(*) FILTER (f.date_sk IS DISTINCT FROM d.date_sk OR f.location_sk IS DISTINCT FROM l.location_sk
                            OR f.property_type_sk IS DISTINCT FROM t.property_type_sk) AS orphan_key,
           (SELECT count(*) - count(DISTINCT (code_commune, code_postal)) FROM ${dim_location})
               AS repeated_location_pair
    FROM ${fact_transactions} f
    LEFT JOIN ${dim_date} d ON f.date_sk = d.date_sk
    LEFT JOIN ${dim_location} l ON f.location_sk = l.location_sk
    LEFT JOIN ${dim_property_type} t ON f.property_type_sk = t.property_type_sk
)
SELECT 'source' AS stage, * FROM source_checks UNPIVOT (violations FOR check_name IN (COLUMNS(*)))
UNION ALL
SELECT 'warehouse', * FROM warehouse_checks UNPIVOT (violations FOR check_name IN (COLUMNS(*)))

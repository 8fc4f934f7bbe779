WITH contents AS (
    SELECT id_mutation, date_mutation, numero_disposition, nature_mutation, valeur_fonciere, code_postal,
           code_commune, nom_commune, code_departement, type_local, surface_reelle_bati, nombre_pieces_principales,
           min(received_at)::TIMESTAMPTZ AS valid_from
    FROM ${typed_rows}
    WHERE valid
    GROUP BY ALL
), kept AS (
    -- A content was the known sale at some time if it arrived before all that sort ahead of it.
    FROM contents
    QUALIFY coalesce(valid_from < min(valid_from) OVER (
        PARTITION BY id_mutation, numero_disposition
        ORDER BY date_mutation, nature_mutation, valeur_fonciere, code_postal, code_commune, nom_commune,
                 code_departement, type_local, surface_reelle_bati, nombre_pieces_principales
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), true)
)
SELECT * EXCLUDE (valid_from),
       year(date_mutation)::INTEGER AS year,
       month(date_mutation)::TINYINT AS month,
       try_cast(round_even(valeur_fonciere / nullif(surface_reelle_bati, 0), 0) AS BIGINT) AS prix_m2,
       (row_number() OVER in_time)::INTEGER AS version,
       valid_from,
       lead(valid_from) OVER in_time AS valid_to
FROM kept
WINDOW in_time AS (PARTITION BY id_mutation, numero_disposition ORDER BY valid_from)

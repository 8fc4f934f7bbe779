-- The first valid row of each sale key, with all its columns.
SELECT *,
       year(date_mutation)::INTEGER AS year,
       month(date_mutation)::TINYINT AS month,
       try_cast(round_even(valeur_fonciere / nullif(surface_reelle_bati, 0), 0) AS BIGINT) AS prix_m2
FROM ${typed_rows}
WHERE valid
QUALIFY row_number() OVER (
    PARTITION BY id_mutation, numero_disposition
    ORDER BY date_mutation, nature_mutation, valeur_fonciere, code_postal, code_commune, nom_commune,
             code_departement, type_local, surface_reelle_bati, nombre_pieces_principales, adresse,
             id_parcelle, lot1_numero, lot1_surface_carrez, surface_terrain, longitude, latitude, received_at
) = 1

SELECT id_mutation, date_text AS date_mutation, numero_disposition, nature_mutation, valeur_fonciere,
       code_postal, code_commune, nom_commune, code_departement, type_local, surface_reelle_bati,
       nombre_pieces_principales,
       CASE WHEN valeur_fonciere IS NULL THEN 'missing_price'
            WHEN valeur_fonciere <= 0 THEN 'non_positive_price'
            WHEN type_local IS NULL THEN 'untyped_without_area'
            ELSE 'residential_without_area' END AS reason
FROM ${typed_rows}
WHERE NOT valid

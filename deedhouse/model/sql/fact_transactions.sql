SELECT id_mutation, numero_disposition, date_sk, location_sk, property_type_sk, nature_mutation,
       valeur_fonciere, surface_reelle_bati, nombre_pieces_principales, prix_m2, s.year, code_departement
FROM ${sales} s
LEFT JOIN ${dim_date} d ON s.date_mutation = d.full_date
LEFT JOIN (SELECT code_commune, code_postal, min(location_sk) AS location_sk FROM ${dim_location} GROUP BY ALL)
    USING (code_commune, code_postal)
LEFT JOIN ${dim_property_type} USING (type_local)

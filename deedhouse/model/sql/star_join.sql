SELECT id_mutation, numero_disposition, full_date, quarter, is_weekend, code_commune, code_postal,
       nom_commune, region, type_local, is_residential, valeur_fonciere, surface_reelle_bati, prix_m2
FROM ${fact_transactions}
JOIN ${dim_date} USING (date_sk)
JOIN ${dim_location} USING (location_sk)
JOIN ${dim_property_type} USING (property_type_sk)

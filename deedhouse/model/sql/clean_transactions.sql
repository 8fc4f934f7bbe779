SELECT id_mutation, date_mutation, numero_disposition, nature_mutation, valeur_fonciere, code_postal,
       code_commune, nom_commune, code_departement, type_local, surface_reelle_bati,
       nombre_pieces_principales, year, month, prix_m2
FROM ${sales}

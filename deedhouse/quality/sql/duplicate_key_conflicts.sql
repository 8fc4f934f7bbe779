SELECT id_mutation, numero_disposition, count(*) AS valid_rows,
       count(DISTINCT (date_mutation, nature_mutation, valeur_fonciere, code_postal, code_commune, nom_commune,
                       code_departement, type_local, surface_reelle_bati, nombre_pieces_principales)) AS versions,
       count(DISTINCT date_mutation) AS dates, count(DISTINCT code_commune) AS communes,
       count(DISTINCT type_local) AS types, min(valeur_fonciere) AS min_price, max(valeur_fonciere) AS max_price
FROM ${typed_rows}
WHERE valid
GROUP BY id_mutation, numero_disposition
HAVING versions >= 2

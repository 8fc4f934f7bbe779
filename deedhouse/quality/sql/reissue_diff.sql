WITH earlier AS (FROM ${clean_transactions}), later AS (FROM ${reissued_sales}),
matched AS (
    SELECT coalesce(e.id_mutation, l.id_mutation) AS id_mutation,
           coalesce(e.numero_disposition, l.numero_disposition) AS numero_disposition,
           e.valeur_fonciere AS old_price, l.valeur_fonciere AS new_price,
           EXISTS (FROM later r WHERE r.year = e.year AND r.code_departement = e.code_departement) AS republished,
           concat_ws(',',
               if(e.date_mutation IS DISTINCT FROM l.date_mutation, 'date_mutation', NULL),
               if(e.nature_mutation IS DISTINCT FROM l.nature_mutation, 'nature_mutation', NULL),
               if(e.valeur_fonciere IS DISTINCT FROM l.valeur_fonciere, 'valeur_fonciere', NULL),
               if(e.code_postal IS DISTINCT FROM l.code_postal, 'code_postal', NULL),
               if(e.code_commune IS DISTINCT FROM l.code_commune, 'code_commune', NULL),
               if(e.nom_commune IS DISTINCT FROM l.nom_commune, 'nom_commune', NULL),
               if(e.code_departement IS DISTINCT FROM l.code_departement, 'code_departement', NULL),
               if(e.type_local IS DISTINCT FROM l.type_local, 'type_local', NULL),
               if(e.surface_reelle_bati IS DISTINCT FROM l.surface_reelle_bati, 'surface_reelle_bati', NULL),
               if(e.nombre_pieces_principales IS DISTINCT FROM l.nombre_pieces_principales,
                  'nombre_pieces_principales', NULL)
           ) AS differing
    FROM earlier e
    FULL JOIN later l
        ON e.id_mutation IS NOT DISTINCT FROM l.id_mutation
       AND e.numero_disposition IS NOT DISTINCT FROM l.numero_disposition
)
SELECT id_mutation, numero_disposition,
       CASE WHEN old_price IS NULL THEN 'added'
            WHEN new_price IS NULL THEN 'withdrawn'
            ELSE 'changed' END AS change_type,
       if(change_type = 'changed', differing, NULL) AS changed_columns, old_price, new_price
FROM matched
WHERE differing <> '' AND (new_price IS NOT NULL OR republished)

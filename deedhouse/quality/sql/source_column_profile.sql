WITH texts AS (
    -- Adding zero turns -0.0 into 0.0, which is the same number.
    SELECT id_mutation, date_text AS date_mutation, numero_disposition::VARCHAR AS numero_disposition,
           nature_mutation, (valeur_fonciere + 0.0)::VARCHAR AS valeur_fonciere, code_postal, code_commune,
           nom_commune, code_departement, type_local, (surface_reelle_bati + 0.0)::VARCHAR AS surface_reelle_bati,
           nombre_pieces_principales::VARCHAR AS nombre_pieces_principales
    FROM ${typed_rows}
), counts AS (
    SELECT column_name, count(*) AS holders
    FROM texts UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
    GROUP BY column_name, cell
)
SELECT column_name, (SELECT count(*) FROM texts) - coalesce(sum(holders), 0)::BIGINT AS null_rows,
       coalesce(sum(holders), 0)::BIGINT AS filled_rows, count(holders) AS distinct_values,
       coalesce(max(holders), 0) AS top_value_rows
FROM unnest(['id_mutation', 'date_mutation', 'numero_disposition', 'nature_mutation', 'valeur_fonciere',
             'code_postal', 'code_commune', 'nom_commune', 'code_departement', 'type_local',
             'surface_reelle_bati', 'nombre_pieces_principales']) required(column_name)
LEFT JOIN counts USING (column_name)
GROUP BY column_name

-- Raw rows with finite numbers, the parsed date, and whether they pass the price and area rules.
SELECT *,
       coalesce(valeur_fonciere > 0, false) AS priced,
       coalesce(valeur_fonciere > 0
                AND (surface_reelle_bati > 0 OR type_local NOT IN ('Maison', 'Appartement')), false) AS valid
FROM (
    SELECT * REPLACE (
               CASE WHEN regexp_full_match(date_mutation, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                     AND date_mutation NOT LIKE '0000%'
                    THEN try_cast(date_mutation AS DATE) END AS date_mutation,
               CASE WHEN isfinite(valeur_fonciere) THEN valeur_fonciere END AS valeur_fonciere,
               CASE WHEN isfinite(surface_reelle_bati) THEN surface_reelle_bati END AS surface_reelle_bati,
               CASE WHEN isfinite(lot1_surface_carrez) THEN lot1_surface_carrez END AS lot1_surface_carrez,
               CASE WHEN isfinite(surface_terrain) THEN surface_terrain END AS surface_terrain,
               CASE WHEN isfinite(longitude) THEN longitude END AS longitude,
               CASE WHEN isfinite(latitude) THEN latitude END AS latitude
           ),
           date_mutation AS date_text
    FROM mutation_rows
)

SELECT id_mutation, numero_disposition, max(valeur_fonciere) AS price_eur,
       count(*) FILTER (home AND surface_reelle_bati > 0) AS dwellings,
       sum(surface_reelle_bati) FILTER (home AND surface_reelle_bati > 0) AS living_area_m2,
       count(*) FILTER (NOT home) AS other_premises, count(DISTINCT id_parcelle) AS parcels,
       price_eur / living_area_m2 AS eur_m2
FROM (
    SELECT DISTINCT * EXCLUDE (received_at), type_local IN ('Maison', 'Appartement') AS home
    FROM ${typed_rows}
    WHERE priced
)
GROUP BY id_mutation, numero_disposition

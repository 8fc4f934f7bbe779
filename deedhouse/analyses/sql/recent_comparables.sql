SELECT id_mutation, numero_disposition, valeur_fonciere, count(*) OVER year_before AS comparables,
       avg(prix_m2) OVER year_before AS avg_eur_m2, avg_eur_m2 * surface_reelle_bati AS estimate_eur,
       max(date_mutation) OVER year_before AS latest_date
FROM ${home_sales}
WINDOW year_before AS (
    PARTITION BY code_commune, type_local
    ORDER BY date_mutation - DATE '1970-01-01' RANGE BETWEEN 365 PRECEDING AND 1 PRECEDING
)

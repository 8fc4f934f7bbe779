SELECT id_mutation, numero_disposition, id_parcelle, date_mutation,
       lag(id_mutation) OVER home AS previous_id_mutation, lag(date_mutation) OVER home AS previous_date,
       (date_mutation - previous_date)::INTEGER AS days_held,
       valeur_fonciere / lag(valeur_fonciere) OVER home AS price_ratio
FROM ${home_sales}
WHERE id_parcelle IS NOT NULL
WINDOW home AS (
    PARTITION BY id_parcelle, lot1_numero, type_local ORDER BY date_mutation, id_mutation, numero_disposition
)
QUALIFY days_held > 0

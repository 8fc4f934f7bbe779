SELECT year, code_departement, count(*) AS row_count, sum(valeur_fonciere) AS total_eur,
       count(date_sk + location_sk + property_type_sk) AS resolved
FROM ${fact_transactions}
GROUP BY ALL

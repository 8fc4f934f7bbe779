SELECT code_departement, min(date_mutation) AS first_date, max(date_mutation) AS last_date,
       count(DISTINCT date_mutation) AS sale_days, (max(nullif(step, 0)) - 1)::INTEGER AS longest_gap_days,
       count(*) - count(date_mutation) AS undated_sales
FROM (
    SELECT *, date_mutation - lag(date_mutation) OVER (PARTITION BY code_departement ORDER BY date_mutation) AS step
    FROM ${sales}
)
GROUP BY code_departement

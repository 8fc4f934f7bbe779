WITH daily AS (
    SELECT code_departement, date_mutation, count(*) AS sold, sum(valeur_fonciere) AS eur
    FROM ${sales}
    WHERE year IN (2022, 2023)
    GROUP BY ALL
), calendar AS (
    SELECT code_departement, DATE '2023-01-01' + unnest(range(365))::INTEGER AS full_date
    FROM (SELECT DISTINCT code_departement FROM daily WHERE year(date_mutation) = 2023)
)
SELECT code_departement, full_date,
       sum(if(date_mutation = full_date, sold, 0))::BIGINT AS sales,
       sum(if(date_mutation = full_date, eur, 0)) AS total_eur,
       sum(if(date_mutation BETWEEN full_date - 6 AND full_date, sold, 0))::BIGINT AS sales_7d,
       sum(if(date_mutation BETWEEN DATE '2023-01-01' AND full_date, sold, 0))::BIGINT AS sales_ytd
FROM calendar
JOIN daily USING (code_departement)
GROUP BY ALL

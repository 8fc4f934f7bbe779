SELECT strftime(full_date, '%Y%m%d')::INTEGER AS date_sk, full_date, year(full_date)::INTEGER AS year,
       quarter(full_date)::TINYINT AS quarter, month(full_date)::TINYINT AS month,
       day(full_date)::TINYINT AS day_of_month, isodow(full_date)::TINYINT AS day_of_week,
       isodow(full_date) IN (6, 7) AS is_weekend
FROM (
    SELECT unnest(generate_series(min(date_mutation), max(date_mutation), INTERVAL 1 DAY))::DATE AS full_date
    FROM ${sales}
)

WITH arrivals AS (
    SELECT id_mutation, numero_disposition, make_timestamp(epoch_us(min(received_at)))::DATE AS first_day
    FROM ${typed_rows}
    WHERE valid
    GROUP BY ALL
), delays AS (
    SELECT code_departement, year, first_day - date_mutation AS delay
    FROM ${sales} s
    JOIN arrivals a
        ON s.id_mutation IS NOT DISTINCT FROM a.id_mutation
       AND s.numero_disposition IS NOT DISTINCT FROM a.numero_disposition
    WHERE date_mutation IS NOT NULL
)
SELECT code_departement, year, count(*) AS sales, count(*) FILTER (delay > 180) AS late_sales,
       quantile_cont(delay, 0.5) AS median_days, quantile_cont(delay, 0.9) AS p90_days,
       max(delay)::INTEGER AS max_days
FROM delays
GROUP BY ALL

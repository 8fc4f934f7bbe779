SELECT r.code_departement, source_rows, bad_price, bad_area, valid_rows - coalesce(kept, 0) AS duplicates,
       coalesce(kept, 0) AS sales, coalesce(undated, 0) AS undated_sales
FROM (
    SELECT code_departement, count(*) AS source_rows, count(*) FILTER (NOT priced) AS bad_price,
           count(*) FILTER (priced AND NOT valid) AS bad_area, count(*) FILTER (valid) AS valid_rows
    FROM ${typed_rows}
    GROUP BY ALL
) r
LEFT JOIN (
    SELECT code_departement, count(*) AS kept, count(*) - count(date_mutation) AS undated FROM ${sales} GROUP BY ALL
) s ON r.code_departement IS NOT DISTINCT FROM s.code_departement

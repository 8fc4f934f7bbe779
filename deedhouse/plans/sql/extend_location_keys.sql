WITH counts AS (
    SELECT code_commune, code_postal, nom_commune, code_departement, count(*) AS sales FROM ${sales} GROUP BY ALL
), register AS (
    SELECT *, false AS is_new FROM location_keys
    UNION ALL
    SELECT (SELECT coalesce(max(location_sk), 0) FROM location_keys)
               + row_number() OVER (ORDER BY code_commune NULLS FIRST, code_postal NULLS FIRST,
                                             nom_commune NULLS FIRST, code_departement NULLS FIRST),
           *, true
    FROM (SELECT * EXCLUDE (sales) FROM counts EXCEPT SELECT * EXCLUDE (location_sk) FROM location_keys)
)
SELECT r.*,
       if(location_sk = min(location_sk) OVER same_location, coalesce(c.sales, 0), 0) AS sales
FROM register r
LEFT JOIN counts c
    ON r.code_commune IS NOT DISTINCT FROM c.code_commune AND r.code_postal IS NOT DISTINCT FROM c.code_postal
   AND r.nom_commune IS NOT DISTINCT FROM c.nom_commune
   AND r.code_departement IS NOT DISTINCT FROM c.code_departement
WINDOW same_location AS (PARTITION BY r.code_commune, r.code_postal, r.nom_commune, r.code_departement)

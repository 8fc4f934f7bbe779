SELECT row_number() OVER (ORDER BY type_local) AS property_type_sk, type_local,
       type_local IN ('Maison', 'Appartement') AS is_residential
FROM (SELECT DISTINCT type_local FROM ${sales} WHERE type_local IS NOT NULL)

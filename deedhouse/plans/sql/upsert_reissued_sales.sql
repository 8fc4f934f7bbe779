WITH stored AS (FROM ${clean_transactions}), reissued AS (FROM ${reissued_sales}),
changed AS (FROM reissued EXCEPT FROM stored)
SELECT *, if(EXISTS (
    FROM stored s
    WHERE s.id_mutation IS NOT DISTINCT FROM c.id_mutation
      AND s.numero_disposition IS NOT DISTINCT FROM c.numero_disposition
), 'updated', 'inserted') AS action
FROM changed c
UNION ALL
SELECT *, 'unchanged'
FROM stored s
ANTI JOIN changed c
    ON s.id_mutation IS NOT DISTINCT FROM c.id_mutation
   AND s.numero_disposition IS NOT DISTINCT FROM c.numero_disposition

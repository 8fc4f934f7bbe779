WITH RECURSIVE holdings AS (
    SELECT DISTINCT id_mutation, id_parcelle
    FROM mutation_rows
    WHERE id_mutation IS NOT NULL AND id_parcelle IS NOT NULL
), reached AS (
    SELECT id_parcelle, min(id_mutation) AS origin FROM holdings GROUP BY ALL
    UNION
    SELECT onward.id_parcelle, origin
    FROM reached
    JOIN holdings here USING (id_parcelle)
    JOIN holdings onward USING (id_mutation)
), labelled AS (
    FROM holdings JOIN (SELECT id_parcelle, min(origin) AS group_id FROM reached GROUP BY ALL) USING (id_parcelle)
)
SELECT DISTINCT id_mutation, group_id, count(DISTINCT id_mutation) OVER (PARTITION BY group_id) AS transfers,
       count(DISTINCT id_parcelle) OVER (PARTITION BY group_id) AS parcels
FROM labelled

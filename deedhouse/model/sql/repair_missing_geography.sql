WITH placed AS (
    SELECT *,
           count(code_postal) OVER (PARTITION BY code_commune, code_postal) AS postcode_votes,
           count(nom_commune) OVER (PARTITION BY code_commune, nom_commune) AS name_votes,
           count(code_departement) OVER (PARTITION BY code_commune, code_departement) AS departement_votes
    FROM ${sales}
    WHERE code_commune IS NOT NULL
), usual AS (
    SELECT code_commune,
           first(code_postal ORDER BY postcode_votes DESC, code_postal) AS usual_postcode,
           first(nom_commune ORDER BY name_votes DESC, nom_commune) AS usual_name,
           first(code_departement ORDER BY departement_votes DESC, code_departement) AS usual_departement
    FROM placed
    GROUP BY code_commune
)
SELECT id_mutation, numero_disposition, code_commune,
       coalesce(p.code_postal, usual_postcode) AS code_postal,
       coalesce(p.nom_commune, usual_name) AS nom_commune,
       coalesce(p.code_departement, usual_departement) AS code_departement,
       (p.code_postal IS NULL AND usual_postcode IS NOT NULL)::INTEGER
           + (p.nom_commune IS NULL AND usual_name IS NOT NULL)::INTEGER
           + (p.code_departement IS NULL AND usual_departement IS NOT NULL)::INTEGER AS filled
FROM placed p
JOIN usual USING (code_commune)
WHERE p.code_postal IS NULL OR p.nom_commune IS NULL OR p.code_departement IS NULL

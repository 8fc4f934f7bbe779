SELECT code_commune, code_postal, count(DISTINCT (nom_commune, code_departement)) AS members,
       count(*) AS sales, sales * (members - 1) AS surplus_rows,
       first(nom_commune ORDER BY nom_commune NULLS FIRST) AS resolved_name,
       first(nom_commune ORDER BY votes DESC, nom_commune) AS usual_name
FROM (
    SELECT *, count(nom_commune) OVER (PARTITION BY code_commune, code_postal, nom_commune) AS votes
    FROM ${sales}
    WHERE code_commune IS NOT NULL AND code_postal IS NOT NULL
)
GROUP BY code_commune, code_postal
HAVING members >= 2

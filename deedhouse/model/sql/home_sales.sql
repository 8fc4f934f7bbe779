FROM ${sales}
WHERE type_local IN ('Maison', 'Appartement') AND prix_m2 BETWEEN 100 AND 50000
  AND date_mutation IS NOT NULL AND code_commune IS NOT NULL AND code_departement IS NOT NULL

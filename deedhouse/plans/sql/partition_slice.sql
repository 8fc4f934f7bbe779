SELECT *, code_departement AS departement
FROM ${fact_transactions}
WHERE year = 2023 AND code_departement = '75'

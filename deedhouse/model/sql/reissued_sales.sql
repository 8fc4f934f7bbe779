-- The later publication, cleaned by the same rules.
WITH mutation_rows AS (FROM reissued_rows)
FROM ${clean_transactions}

WITH votes AS (
    SELECT code_commune, make_date(year, month, 1) AS month_start, nom_commune, count(*) AS votes
    FROM ${sales}
    WHERE date_mutation IS NOT NULL AND code_commune IS NOT NULL AND nom_commune IS NOT NULL
    GROUP BY ALL
), months AS (
    SELECT code_commune, month_start, first(nom_commune ORDER BY votes DESC, nom_commune) AS name,
           sum(votes) AS votes
    FROM votes
    GROUP BY code_commune, month_start
), changes AS (
    SELECT *, name IS DISTINCT FROM lag(name) OVER (PARTITION BY code_commune ORDER BY month_start) AS renamed
    FROM months
), versions AS (
    SELECT *, (count_if(renamed) OVER (PARTITION BY code_commune ORDER BY month_start))::INTEGER AS version
    FROM changes
)
SELECT code_commune, version, name AS nom_commune, min(month_start) AS valid_from,
       lead(min(month_start)) OVER (PARTITION BY code_commune ORDER BY version) AS valid_to,
       sum(votes)::BIGINT AS sales
FROM versions
GROUP BY code_commune, version, name

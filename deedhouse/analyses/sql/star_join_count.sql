SELECT count(*) AS facts,
       count(*) FILTER (date_mutation IS NOT NULL AND code_commune IS NOT NULL AND code_postal IS NOT NULL
                        AND type_local IS NOT NULL) AS resolved
FROM ${sales}

SELECT row_number() OVER (ORDER BY code_commune NULLS FIRST, code_postal NULLS FIRST,
                                   nom_commune NULLS FIRST, code_departement NULLS FIRST) AS location_sk,
       *,
       -- The built-in regions and their departement codes.
       CASE WHEN code_departement IN ('38', '42', '63', '69') THEN 'Auvergne-Rhône-Alpes'
            WHEN code_departement IN ('22', '29', '35', '56') THEN 'Bretagne'
            WHEN code_departement IN ('67', '68') THEN 'Grand Est'
            WHEN code_departement IN ('59', '62') THEN 'Hauts-de-France'
            WHEN code_departement IN ('75', '77', '78', '91', '92', '93', '94', '95') THEN 'Île-de-France'
            WHEN code_departement IN ('33') THEN 'Nouvelle-Aquitaine'
            WHEN code_departement IN ('11', '30', '31', '34') THEN 'Occitanie'
            WHEN code_departement IN ('44') THEN 'Pays de la Loire'
            WHEN code_departement IN ('04', '05', '06', '13', '83', '84') THEN 'Provence-Alpes-Côte d''Azur'
            WHEN code_departement IS NOT NULL THEN 'Other' END AS region
FROM (SELECT DISTINCT code_commune, code_postal, nom_commune, code_departement FROM ${sales})

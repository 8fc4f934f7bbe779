-- Each landed file with the names in its header and its status.
WITH named AS (
    SELECT file_name, coalesce(header_line, '') = '' AS zero_bytes,
           [regexp_replace(name, '^"(.*)"$', '\1')
            FOR name IN string_split(regexp_replace(header_line, '^\x{FEFF}', ''), ',')] AS header,
           ['id_mutation', 'date_mutation', 'numero_disposition', 'nature_mutation', 'valeur_fonciere',
            'code_postal', 'code_commune', 'nom_commune', 'code_departement', 'type_local',
            'surface_reelle_bati', 'nombre_pieces_principales'] AS required,
           ['adresse', 'id_parcelle', 'lot1_numero', 'lot1_surface_carrez', 'surface_terrain', 'longitude',
            'latitude', 'received_at'] AS optional
    FROM landing_files
)
SELECT *,
       CASE WHEN NOT regexp_full_match(file_name, 'extract_[0-9]{4}_dep[0-9A-Z]{2,3}\.csv(\.gz)?') THEN 'ignored'
            WHEN zero_bytes THEN 'empty'
            WHEN list_sort([name FOR name IN header IF name IN required]) <> list_sort(required) THEN 'refused'
            ELSE 'usable' END AS status
FROM named

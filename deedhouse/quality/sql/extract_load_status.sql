WITH landed AS (
    SELECT try_cast(file_name[9:12] AS INTEGER) AS extract_year,
           regexp_extract(file_name, '_dep([0-9A-Z]+)', 1) AS extract_departement,
           count(*) FILTER (status = 'usable') AS usable_files,
           sum(data_lines) FILTER (status = 'usable') AS usable_lines
    FROM ${check_extract_headers}
    WHERE status <> 'ignored'
    GROUP BY ALL
), logged AS (
    SELECT extract_year, code_departement AS extract_departement,
           list(load_status ORDER BY logged_at, entry_id) AS history
    FROM load_ledger
    GROUP BY ALL
)
SELECT extract_year, extract_departement,
       CASE WHEN list_contains(history, 'loaded') THEN 'loaded'
            WHEN usable_files > 0 THEN 'pending'
            WHEN usable_files = 0 THEN 'blocked'
            ELSE 'missing' END AS state,
       coalesce(usable_lines, 0)::BIGINT AS data_lines,
       coalesce(len([entry FOR entry IN history IF entry = 'loaded']), 0) AS loads,
       coalesce(len([entry FOR entry IN history IF entry = 'failed']), 0) AS failures,
       history[-1] AS last_status
FROM landed
FULL JOIN logged USING (extract_year, extract_departement)

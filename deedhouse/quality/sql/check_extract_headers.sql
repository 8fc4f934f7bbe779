SELECT file_name, status,
       CASE WHEN status IN ('refused', 'usable') THEN
           coalesce(array_to_string(list_sort([name FOR name IN required IF name NOT IN header]), ','), '')
       END AS missing_columns,
       CASE WHEN status IN ('refused', 'usable') THEN
           coalesce(array_to_string(list_sort(list_distinct(
               [name FOR name IN header IF name NOT IN required AND name NOT IN optional]
           )), ','), '')
       END AS unknown_columns,
       if(zero_bytes, 0, (SELECT count(*) FROM ${filled_lines} l WHERE l.file_name = f.file_name)) AS data_lines
FROM ${extract_headers} f

WITH RECURSIVE successors AS (
    SELECT old_code, first(new_code ORDER BY effective_date DESC, new_code) AS successor
    FROM commune_mergers
    WHERE old_code <> new_code
    GROUP BY old_code
), communes AS (
    SELECT code_commune, count(*) AS sales FROM ${sales} WHERE code_commune IS NOT NULL GROUP BY ALL
), walks AS (
    SELECT code_commune, [code_commune] AS visited FROM communes
    UNION ALL
    SELECT code_commune, list_append(visited, successor)
    FROM walks
    JOIN successors ON old_code = visited[-1]
    WHERE NOT list_contains(visited, successor)
), ends AS (
    SELECT code_commune, visited,
           if(successor IS NULL, visited[-1], list_min(visited[list_position(visited, successor):])) AS current_code
    FROM (SELECT code_commune, arg_max(visited, len(visited)) AS visited FROM walks GROUP BY ALL)
    LEFT JOIN successors ON old_code = visited[-1]
)
SELECT code_commune, current_code, (list_position(visited, current_code) - 1)::INTEGER AS hops, sales,
       (sum(sales) OVER (PARTITION BY current_code))::BIGINT AS current_sales
FROM ends
JOIN communes USING (code_commune)

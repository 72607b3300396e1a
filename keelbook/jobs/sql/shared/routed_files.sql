-- Every snapshot file with the names in its path and, if it is one array of objects, those objects.
SELECT * EXCLUDE (items),
       (schema_name, table_name) IN (SELECT (schema_name, table_name) FROM declared_columns) AS belongs,
       CASE WHEN len([1 FOR item IN items IF json_type(item) IS DISTINCT FROM 'OBJECT']) = 0 THEN items END AS objects
FROM (
    SELECT file_path, snapshot_no,
           nullif(lower(regexp_extract(file_path, '\[([^\[\]]+)\]\.\[([^\[\]]+)\]\.json$', 1)), '') AS schema_name,
           nullif(lower(regexp_extract(file_path, '\[([^\[\]]+)\]\.\[([^\[\]]+)\]\.json$', 2)), '') AS table_name,
           CASE WHEN NOT json_valid(body) THEN NULL
                WHEN json_type(body) = 'ARRAY' THEN json_extract(body, '$[*]') END AS items
    FROM (
        -- DuckDB reads JSON fractions as doubles, so loan amounts are quoted to keep all their digits.
        SELECT *, regexp_replace(regexp_replace(file_text, '^\x{FEFF}', ''),
                                 '("(?:credit|debit)"\s*:\s*)(-?\d+\.\d+)\b', '\1"\2"', 'g') AS body
        FROM snapshot_files
    )
)

SELECT snapshot_no, table_name, key_name,
       array_to_string([coalesce(part, 'NULL') FOR part IN parts], '|') AS key_value, count(*) AS copies,
       min(file_path) AS file_path, first(position ORDER BY file_path, position) AS position
FROM (
    SELECT *, 'primary' AS key_name, primary_key AS parts FROM judged_objects
    UNION ALL
    SELECT *, 'unique', unique_key FROM judged_objects WHERE unique_key IS NOT NULL
)
WHERE snapshot_no >= 1 AND NOT bad
GROUP BY snapshot_no, table_name, key_name, parts
HAVING count(*) > 1

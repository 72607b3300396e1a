SELECT snapshot_no, table_name, file_path, position, column_name, rule
FROM object_cells
WHERE snapshot_no >= 1 AND rule IS NOT NULL

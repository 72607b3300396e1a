-- Every object of the readable files that belong to a table.
SELECT snapshot_no, table_name, file_path, (generate_subscripts(objects, 1) - 1)::INT AS position,
       unnest(objects) AS object
FROM routed_files
WHERE belongs

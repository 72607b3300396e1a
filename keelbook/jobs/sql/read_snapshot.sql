SELECT file_path, snapshot_no, schema_name, table_name,
       CASE WHEN table_name IS NULL THEN 'skipped' WHEN NOT belongs THEN 'unknown_table'
            WHEN objects IS NULL THEN 'broken' ELSE 'read' END AS status,
       if(status = 'read', len(objects), NULL) AS object_count
FROM routed_files

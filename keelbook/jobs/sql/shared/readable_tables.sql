-- The snapshots and tables that have at least one readable file.
SELECT DISTINCT snapshot_no, table_name FROM routed_files WHERE belongs AND objects IS NOT NULL

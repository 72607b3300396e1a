-- The shared expressions read snapshot_supplement.
WITH arrivals AS (
    SELECT table_name, file_path, position, object,
           row_number() OVER (PARTITION BY table_name ORDER BY written_at >= '2023-01-10', file_path, position) AS number
    FROM judged_objects
    JOIN (SELECT file_path, written_at FROM snapshot_files) USING (file_path)
    ANTI JOIN (
        SELECT * FROM object_cells WHERE if(key = 'primary', text IS NOT NULL, rule = 'not_null')
    ) USING (file_path, position)
    WHERE snapshot_no = 0 AND NOT bad
), all_invoices AS (
    SELECT invoice_id, status_code, NULL AS file_path, NULL AS position FROM invoices
    UNION ALL
    SELECT (SELECT coalesce(max(invoice_id), 0) FROM invoices) + number, object ->> 'status_code', file_path, position
    FROM arrivals WHERE table_name = 'invoices'
), all_rows AS (
    SELECT 'invoices' AS table_name, invoice_id AS row_id, invoice_id, file_path, position FROM all_invoices
    UNION ALL SELECT 'invoice_lines', line_id, invoice_id, NULL, NULL FROM invoice_lines
    UNION ALL SELECT 'time_logs', time_log_id, invoice_id, NULL, NULL FROM time_logs
    UNION ALL
    SELECT 'time_logs', (SELECT coalesce(max(time_log_id), 0) FROM time_logs) + number,
           (object ->> 'invoice_id')::BIGINT, file_path, position
    FROM arrivals WHERE table_name = 'time_logs'
)
SELECT table_name, row_id, invoice_id,
       coalesce(invoice_id IN (
           SELECT invoice_id FROM all_invoices WHERE lower(rtrim(status_code, ' ')) IN ('paid', 'void')
       ), false) AS is_archived,
       file_path, position
FROM all_rows

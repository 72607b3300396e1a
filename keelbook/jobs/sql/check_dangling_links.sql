SELECT 'time_logs' AS table_name, 'invoice_id' AS column_name, time_log_id AS row_id, invoice_id::VARCHAR AS link_value
FROM time_logs
WHERE invoice_id IS NOT NULL AND invoice_id NOT IN (SELECT invoice_id FROM invoices)
UNION ALL
SELECT 'invoice_lines', 'project_id', line_id, project_id::VARCHAR
FROM invoice_lines
WHERE project_id IS NOT NULL AND project_id NOT IN (SELECT project_id FROM projects)
UNION ALL
SELECT 'loan_transactions', 'related_id', transaction_id, related_id::VARCHAR
FROM loan_transactions
WHERE related_id IS NOT NULL AND related_id NOT IN (SELECT transaction_id FROM loan_transactions)
UNION ALL
SELECT 'fill_ups', 'station', fill_up_id, station
FROM fill_ups
WHERE lower(rtrim(station, ' ')) NOT IN (
    SELECT lower(rtrim(entry_name, ' ')) FROM master_lists WHERE list_name = 'Stations'
)

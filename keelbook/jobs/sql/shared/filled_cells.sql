-- Per stored table and column, the table's rows and the column's non-null values.
SELECT schema_name, table_name, column_name, row_count, filled
FROM (
    SELECT 'master_lists' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM master_lists
    UNION ALL BY NAME SELECT 'cars' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM cars
    UNION ALL BY NAME SELECT 'fill_ups' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM fill_ups
    UNION ALL BY NAME SELECT 'car_records' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM car_records
    UNION ALL BY NAME
    SELECT 'customer_master' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM customer_master
    UNION ALL BY NAME SELECT 'projects' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM projects
    UNION ALL BY NAME SELECT 'time_logs' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM time_logs
    UNION ALL BY NAME
    SELECT 'reported_periods' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM reported_periods
    UNION ALL BY NAME SELECT 'invoices' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM invoices
    UNION ALL BY NAME SELECT 'invoice_lines' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM invoice_lines
    UNION ALL BY NAME
    SELECT 'loan_transactions' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM loan_transactions
) UNPIVOT (filled FOR column_name IN (COLUMNS(* EXCLUDE (table_name, row_count))))
JOIN declared_columns USING (table_name, column_name)

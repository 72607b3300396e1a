WITH synced AS (SELECT table_name FROM readable_tables WHERE snapshot_no = 3),
new_cars AS (SELECT * FROM offered_cars UNION ALL SELECT * FROM cars WHERE 'cars' NOT IN (FROM synced)),
new_projects AS (SELECT * FROM offered_projects UNION ALL SELECT * FROM projects WHERE 'projects' NOT IN (FROM synced)),
parents (parent, id) AS (
    SELECT list_name, entry_id FROM master_lists WHERE list_name IN ('Drivers', 'Terms')
    UNION ALL SELECT 'car', car_id FROM new_cars
    UNION ALL SELECT 'project', project_id FROM new_projects
    UNION ALL SELECT 'customer', customer_id FROM offered_customers WHERE snapshot_no = 3
    UNION ALL SELECT 'customer', customer_id FROM customer_master WHERE 'customer_master' NOT IN (FROM synced)
    UNION ALL SELECT 'period', period_id FROM reported_periods
    UNION ALL SELECT 'invoice', invoice_id FROM invoices
), children (table_name, column_name, parent, id, child_id) AS (
    SELECT 'cars', 'driver_id', 'Drivers', driver_id, car_id FROM new_cars
    UNION ALL SELECT 'fill_ups', 'car_id', 'car', car_id, fill_up_id FROM fill_ups
    UNION ALL SELECT 'car_records', 'car_id', 'car', car_id, row_id FROM car_records
    UNION ALL SELECT 'projects', 'customer_id', 'customer', customer_id, project_id FROM new_projects
    UNION ALL SELECT 'projects', 'default_term_id', 'Terms', default_term_id, project_id FROM new_projects
    UNION ALL SELECT 'time_logs', 'project_id', 'project', project_id, time_log_id FROM time_logs
    UNION ALL SELECT 'time_logs', 'car_id', 'car', car_id, time_log_id FROM time_logs
    UNION ALL SELECT 'time_logs', 'period_id', 'period', period_id, time_log_id FROM time_logs
    UNION ALL SELECT 'reported_periods', 'project_id', 'project', project_id, period_id FROM reported_periods
    UNION ALL SELECT 'invoices', 'customer_id', 'customer', customer_id, invoice_id FROM invoices
    UNION ALL SELECT 'invoices', 'terms_id', 'Terms', terms_id, invoice_id FROM invoices
    UNION ALL SELECT 'invoice_lines', 'invoice_id', 'invoice', invoice_id, line_id FROM invoice_lines
    UNION ALL SELECT 'loan_transactions', 'customer_id', 'customer', customer_id, transaction_id FROM loan_transactions
)
SELECT table_name, column_name, id AS missing_id, count(*) AS child_rows, min(child_id) AS first_child_id
FROM children ANTI JOIN parents USING (parent, id)
WHERE id IS NOT NULL
GROUP BY ALL

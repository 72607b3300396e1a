WITH owned_periods AS (
    SELECT period_id, customer_id FROM reported_periods JOIN projects USING (project_id)
), owned_logs AS (
    SELECT time_log_id, customer_id FROM time_logs JOIN projects USING (project_id)
    UNION
    SELECT time_log_id, customer_id FROM time_logs JOIN owned_periods USING (period_id)
), dependents AS (
    SELECT customer_id, 'project' AS kind FROM projects
    UNION ALL SELECT customer_id, 'invoice' FROM invoices
    UNION ALL SELECT customer_id, 'loan' FROM loan_transactions
    UNION ALL SELECT customer_id, 'line' FROM invoice_lines JOIN invoices USING (invoice_id)
    UNION ALL SELECT customer_id, 'period' FROM owned_periods
    UNION ALL SELECT customer_id, 'log' FROM owned_logs
)
SELECT customer_id, count(*) FILTER (kind = 'project') AS projects, count(*) FILTER (kind = 'invoice') AS invoices,
       count(*) FILTER (kind = 'loan') AS loan_transactions, count(*) FILTER (kind = 'line') AS invoice_lines,
       count(*) FILTER (kind = 'period') AS reported_periods, count(*) FILTER (kind = 'log') AS time_logs,
       count(kind) = 0 AS deletable
FROM customer_master LEFT JOIN dependents USING (customer_id)
WHERE customer_id NOT IN (SELECT customer_id FROM offered_customers WHERE snapshot_no = 3)
  AND 'customer_master' IN (SELECT table_name FROM readable_tables WHERE snapshot_no = 3)
GROUP BY customer_id

SELECT time_log_id, invoice_id, work_date, project_id, project_name, minutes / 60 AS hours, hourly_rate,
       hourly_rate * hours AS cost
FROM dated_logs LEFT JOIN projects USING (project_id)
WHERE invoice_id IN (SELECT invoice_id FROM invoices)

SELECT time_log_id, invoice_id, invoices.customer_id, work_date, invoice_date,
       (invoice_date - work_date)::INT AS days_to_invoice, minutes / 60 AS hours, hours * hourly_rate AS cost
FROM dated_logs JOIN invoices USING (invoice_id) LEFT JOIN projects USING (project_id)

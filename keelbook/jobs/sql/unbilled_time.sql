SELECT project_id, customer_id, count(*) AS logs, count(invoice_id) AS lost_invoice_logs,
       sum(minutes) / 60 AS hours, sum(minutes) / 60 * hourly_rate AS unbilled_value,
       min(work_date) AS first_date, max(work_date) AS last_date
FROM dated_logs
ANTI JOIN invoices USING (invoice_id)
LEFT JOIN projects USING (project_id)
GROUP BY project_id, customer_id, hourly_rate

-- Invoices with the sums of their lines and of their time.
SELECT *
FROM invoices
LEFT JOIN (
    SELECT invoice_id, sum(extended_amount) AS extended_amount, sum(tax_amount) AS tax_amount,
           sum(total_amount) AS total_amount
    FROM priced_lines
    GROUP BY ALL
) USING (invoice_id)
LEFT JOIN (
    SELECT invoice_id, sum(minutes) / 60 AS hours, sum(minutes / 60 * hourly_rate) AS time_cost
    FROM dated_logs LEFT JOIN projects USING (project_id)
    GROUP BY ALL
) USING (invoice_id)

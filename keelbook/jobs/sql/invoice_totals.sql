SELECT invoice_id, customer_id, extended_amount, tax_amount, total_amount, hours, time_cost FROM totalled_invoices

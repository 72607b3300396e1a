-- Invoice lines with their computed columns.
SELECT *, quantity * unit_price AS extended_amount, quantity * unit_price * tax_rate AS tax_amount,
       quantity * unit_price * (1 + coalesce(tax_rate, 0)) AS total_amount
FROM invoice_lines

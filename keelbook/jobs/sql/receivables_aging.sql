SELECT customer_id,
       CASE WHEN days IS NULL THEN 'no_due_date' WHEN days > 90 THEN 'over_90' WHEN days > 60 THEN '61_90'
            WHEN days > 30 THEN '31_60' WHEN days > 0 THEN '1_30' ELSE 'current' END AS bucket,
       count(*) AS invoices, sum(total_amount) AS line_total, sum(time_cost) AS time_cost,
       min(due_date) AS oldest_due_date
FROM (SELECT *, DATE '2022-12-31' - due_date AS days FROM totalled_invoices)
WHERE invoice_date <= DATE '2022-12-31'
  AND lower(rtrim(status_code, ' ')) NOT IN ('draft', 'void')
  AND (paid_at IS NULL OR paid_at >= TIMESTAMP '2023-01-01')
GROUP BY ALL

SELECT car_id, year(spent_at)::INT AS year, month(spent_at)::INT AS month, count(*) AS entries, sum(amount) AS amount,
       sum(ledger.amount) FILTER (row_source = 'FillUps') AS fuel_amount, max(total_miles) AS total_miles
FROM ledger
GROUP BY ALL

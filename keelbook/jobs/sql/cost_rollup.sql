SELECT car_id, year, month, sum(amount) AS amount
FROM (SELECT *, year(spent_at)::INT AS year, month(spent_at)::INT AS month FROM ledger)
GROUP BY car_id, ROLLUP (year, month)

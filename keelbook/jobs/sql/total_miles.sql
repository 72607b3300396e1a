SELECT car_id, max(total_miles) AS total_miles FROM ledger GROUP BY ALL

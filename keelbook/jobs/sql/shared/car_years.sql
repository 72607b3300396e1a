-- Each car's claimable cost and driven miles per year.
SELECT car_id, year(spent_at)::INT AS year, sum(amount) AS cost,
       (max(total_miles) - min(total_miles))::DECIMAL(15,4) AS total_miles
FROM ledger
WHERE spent_at > TIMESTAMP '2015-03-16'
GROUP BY ALL

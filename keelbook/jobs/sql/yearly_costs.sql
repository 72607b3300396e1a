WITH years AS (
    SELECT car_id, year(spent_at)::INT AS year, sum(amount) AS cost, max(total_miles) AS miles
    FROM ledger
    GROUP BY ALL
)
SELECT y.car_id, y.year, y.cost AS yearly_cost, y.miles AS total_miles,
       (y.miles - coalesce(last.miles, starting_miles))::DECIMAL(15,4) AS miles_this_year,
       y.cost - coalesce(last.cost, 0) AS cost_difference_year, y.cost / nullif(y.miles, 0) AS cost_per_mile
FROM years y
LEFT JOIN years last ON last.car_id = y.car_id AND last.year = y.year - 1
LEFT JOIN cars ON cars.car_id = y.car_id

SELECT * EXCLUDE (action, miles_units, gallon_units),
       try_cast(round(cost_per_gallon::DECIMAL(19,4) * gallons, 4) AS DECIMAL(14,4)) AS extended_cost,
       try_cast(
           CASE WHEN gallons = 0 THEN 0
                ELSE sign(tank_miles) * sign(gallons) * ((miles_units * 20000 + gallon_units) // (gallon_units * 2))
           END::DECIMAL(30,0) * 0.0001 AS DECIMAL(14,4)
       ) AS miles_per_gallon,
       action
FROM (
    SELECT *, abs(tank_miles::DECIMAL(24,4) * 10000)::HUGEINT AS miles_units,
           abs(gallons::DECIMAL(24,4) * 10000)::HUGEINT AS gallon_units
    FROM upserted_fill_ups
)

SELECT * EXCLUDE (miles_per_gallon), count(*) OVER purchase AS copies
FROM priced_fill_ups
WINDOW purchase AS (PARTITION BY car_id, filled_at, cost_per_gallon, gallons, total_miles)
QUALIFY fill_up_id = min(fill_up_id) OVER purchase

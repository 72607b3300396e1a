-- Every car expense.
SELECT fill_up_id AS row_id, 'FillUps' AS row_source, car_id, filled_at AS spent_at,
       extended_cost AS amount, total_miles
FROM priced_fill_ups
UNION ALL
SELECT row_id, row_source, car_id, recorded_at, amount, NULL
FROM car_records
WHERE row_source IN ('Payments', 'InsurancePayments') AND recorded_at IS NOT NULL
UNION ALL
SELECT row_id, row_source, car_id, recorded_at, extended_cost, miles
FROM priced_services
WHERE recorded_at IS NOT NULL

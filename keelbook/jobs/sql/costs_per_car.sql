SELECT car_id, try_cast(round(coalesce(COLUMNS(* EXCLUDE (car_id)), 0), 2) AS DECIMAL(12,2))
FROM (
    SELECT car_id,
           sum(amount) FILTER (row_source = 'FillUps') AS fill_ups,
           sum(amount) FILTER (row_source = 'InsurancePayments') AS insurance_payments,
           sum(amount) FILTER (row_source = 'Payments') AS payments,
           sum(amount) FILTER (row_source = 'OilChanges') AS oil_changes,
           sum(amount) FILTER (row_source = 'OtherServices') AS other_services,
           sum(amount) FILTER (row_source = 'Tires') AS tires,
           sum(amount) AS total_cost
    FROM ledger
    GROUP BY ALL
)

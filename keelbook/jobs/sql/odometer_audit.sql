SELECT *, if(odometer < previous_odometer, 'backwards', 'leap') AS issue
FROM (
    SELECT row_source, row_id, car_id, spent_at AS read_at, total_miles AS odometer,
           lag(spent_at) OVER car AS previous_at, lag(total_miles) OVER car AS previous_odometer
    FROM ledger
    WHERE total_miles IS NOT NULL
    WINDOW car AS (PARTITION BY car_id ORDER BY spent_at, total_miles, row_source, row_id)
)
WHERE odometer - previous_odometer NOT BETWEEN 0 AND 5000

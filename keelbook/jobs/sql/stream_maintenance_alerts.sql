SELECT row_id AS schedule_id, car_id, miles AS scheduled_miles, fill_up_id, filled_at, total_miles
FROM car_records JOIN fill_ups USING (car_id)
WHERE row_source = 'MaintenanceSchedules' AND completed_on IS NULL AND total_miles >= miles
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY filled_at, fill_up_id) = 1

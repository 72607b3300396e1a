SELECT driver_id, car_id, row_id AS schedule_id, entry_name AS driver, make, model_name, sub_model,
       coalesce(odometer, starting_miles)::DECIMAL(14,4) AS total_miles, miles AS scheduled_miles,
       if(completed_on IS NULL, miles - total_miles, NULL)::DECIMAL(15,4) AS due_in,
       work_item, completed_on, completed_on IS NOT NULL AS is_complete
FROM car_records
JOIN cars USING (car_id)
JOIN master_lists ON entry_id = driver_id AND list_name = 'Drivers'
LEFT JOIN (SELECT car_id, max(total_miles) AS odometer FROM ledger GROUP BY ALL) USING (car_id)
WHERE row_source = 'MaintenanceSchedules'

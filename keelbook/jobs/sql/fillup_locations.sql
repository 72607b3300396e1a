SELECT entry_id AS station_id, fill_up_id, car_id, driver_id, coalesce(entry_name, f.station) AS station,
       address1, city, state_name, zip_code, tank_miles, filled_at, model_year, make, model_name,
       row_number() OVER (ORDER BY filled_at, fill_up_id, entry_id) AS order_number
FROM fill_ups f
JOIN cars USING (car_id)
LEFT JOIN (SELECT * FROM master_lists WHERE list_name = 'Stations')
    ON lower(rtrim(entry_name, ' ')) = lower(rtrim(f.station, ' '))

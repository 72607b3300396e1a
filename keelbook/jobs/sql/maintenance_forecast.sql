SELECT row_id AS schedule_id, car_id, coalesce(readings, 0) AS readings, miles_per_day, last_miles,
       if(miles_per_day >= 0.01, (miles - last_miles) / miles_per_day, NULL) AS days_until_due
FROM car_records
LEFT JOIN (
    SELECT car_id, count(*) AS readings, last(total_miles ORDER BY filled_at, fill_up_id) AS last_miles,
           if(count(DISTINCT filled_at::DATE) > 1,
              regr_slope(total_miles, filled_at::DATE - DATE '1970-01-01'), NULL) AS miles_per_day
    FROM fill_ups
    WHERE total_miles > 0
    GROUP BY car_id
) USING (car_id)
WHERE row_source = 'MaintenanceSchedules' AND completed_on IS NULL

SELECT project_id, year, sum(minutes) / 60 AS hours, sum(minutes) / 60 * hourly_rate AS time_value,
       coalesce(sum(miles * mile_rate), 0) AS car_expense,
       coalesce(sum(miles) FILTER (mile_rate IS NULL), 0) AS unpriced_miles, time_value - car_expense AS margin
FROM dated_logs
LEFT JOIN (SELECT car_id, year, cost / nullif(total_miles, 0) AS mile_rate FROM car_years) USING (car_id, year)
LEFT JOIN projects USING (project_id)
GROUP BY project_id, year, hourly_rate

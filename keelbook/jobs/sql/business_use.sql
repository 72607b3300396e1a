SELECT car_id, year, cost, logged_miles, total_miles,
       regexp_replace(round(try_cast(100 * logged_miles / nullif(total_miles, 0) AS DECIMAL(38,6)), 2)::VARCHAR,
                      '\.?0*$', '') || '%' AS percent_business,
       cost * logged_miles / nullif(total_miles, 0) AS expense
FROM car_years
JOIN (
    SELECT car_id, year(work_date)::INT AS year, sum(miles) AS logged_miles
    FROM time_logs
    WHERE miles IS NOT NULL
    GROUP BY ALL
) USING (car_id, year)

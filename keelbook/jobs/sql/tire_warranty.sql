SELECT row_id AS tire_id, car_id, recorded_at,
       CASE WHEN year(recorded_at) * 12 + month(recorded_at) - 1 + warranty_months BETWEEN 12 AND 119999
            THEN recorded_at + to_months(warranty_months) END AS expire_date,
       (miles + warranty_miles)::DECIMAL(15,4) AS expire_miles, extended_cost
FROM priced_services
WHERE row_source = 'Tires'

-- Oil changes, other services and tires with their cost.
SELECT *,
       try_cast(round(CASE row_source
           WHEN 'OilChanges' THEN
               (coalesce(oil_cost, 0)::DECIMAL(19,4) + coalesce(filter_cost, 0) + coalesce(labor_cost, 0)
                + coalesce(other_cost, 0)) * (1 + coalesce(tax_rate, 0))
           WHEN 'OtherServices' THEN unit_cost::DECIMAL(19,4) * (1 + tax_rate)
           ELSE unit_cost::DECIMAL(19,4) * quantity * (1 + tax_rate)
       END, 4) AS DECIMAL(14,4)) AS extended_cost
FROM car_records
WHERE row_source IN ('OilChanges', 'OtherServices', 'Tires')

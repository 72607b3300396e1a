SELECT row_id AS oil_change_id, car_id, recorded_at, shop, extended_cost
FROM priced_services
WHERE row_source = 'OilChanges'

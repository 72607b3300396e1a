SELECT row_id AS service_id, car_id, recorded_at, work_item, extended_cost
FROM priced_services
WHERE row_source = 'OtherServices'

-- The car objects that convert, typed.
SELECT snapshot_no, file_path, position, verdict, unnest(json_transform(object, '{
    "car_id": "BIGINT", "driver_id": "BIGINT", "make": "VARCHAR", "model_name": "VARCHAR", "model_year": "INT",
    "sub_model": "VARCHAR", "starting_miles": "VARCHAR", "notes": "VARCHAR", "purchased_at": "TIMESTAMP",
    "sold_at": "TIMESTAMP"
}')::STRUCT(
    car_id BIGINT, driver_id BIGINT, make VARCHAR, model_name VARCHAR, model_year INT, sub_model VARCHAR,
    starting_miles DECIMAL(12,2), notes VARCHAR, purchased_at TIMESTAMP, sold_at TIMESTAMP
))
FROM judged_objects
WHERE table_name = 'cars' AND NOT bad

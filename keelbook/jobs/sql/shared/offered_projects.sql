-- The projects that snapshot 3 offers.
SELECT unnest(json_transform(object, '{
    "project_id": "BIGINT", "project_name": "VARCHAR", "customer_id": "BIGINT", "hourly_rate": "DOUBLE",
    "default_miles": "DOUBLE", "default_term_id": "BIGINT"
}'))
FROM judged_objects
WHERE table_name = 'projects' AND snapshot_no = 3 AND verdict = 'accepted'

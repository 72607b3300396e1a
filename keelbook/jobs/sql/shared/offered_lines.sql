-- The accepted invoice lines of every snapshot and the inbox, typed.
SELECT snapshot_no, unnest(json_transform(object, '{
    "line_id": "BIGINT", "description": "VARCHAR", "quantity": "DOUBLE", "unit_price": "DOUBLE",
    "tax_rate": "DOUBLE", "project_id": "BIGINT", "invoice_id": "BIGINT"
}'))
FROM judged_objects
WHERE table_name = 'invoice_lines' AND verdict = 'accepted'

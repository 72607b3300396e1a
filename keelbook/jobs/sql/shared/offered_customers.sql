-- The accepted customer objects of every snapshot, typed.
SELECT snapshot_no, file_path, position, unnest(json_transform(object, '{
    "customer_id": "BIGINT", "company_name": "VARCHAR", "first_name": "VARCHAR", "last_name": "VARCHAR",
    "address1": "VARCHAR", "address2": "VARCHAR", "city": "VARCHAR", "state_name": "VARCHAR",
    "postal_code": "VARCHAR", "country": "VARCHAR", "accounting_email": "VARCHAR", "contract_email": "VARCHAR",
    "phone": "VARCHAR", "notes": "VARCHAR"
}'))
FROM judged_objects
WHERE table_name = 'customer_master' AND verdict = 'accepted'

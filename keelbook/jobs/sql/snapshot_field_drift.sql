WITH fields AS (
    SELECT snapshot_no, table_name, key AS field_name, count(*) AS objects_with_field,
           count(*) FILTER (type = 'NULL') AS explicit_nulls
    FROM file_objects, json_each(object)
    GROUP BY ALL
)
SELECT snapshot_no, table_name, field_name,
       CASE WHEN (table_name, field_name) IN (SELECT (table_name, column_name) FROM declared_columns) THEN 'declared'
            WHEN table_name || '.' || field_name IN (
                'fill_ups.extended_cost', 'fill_ups.miles_per_gallon', 'car_records.extended_cost',
                'car_records.expire_date', 'car_records.expire_miles', 'car_records.is_complete', 'time_logs.hours',
                'reported_periods.has_rendering', 'invoices.has_rendered_invoice', 'invoice_lines.extended_amount',
                'invoice_lines.tax_amount', 'invoice_lines.total_amount') THEN 'computed'
            WHEN (table_name, lower(field_name)) IN (SELECT (table_name, column_name) FROM declared_columns)
                THEN 'miscased'
            ELSE 'unknown'
       END AS field_status,
       objects_with_field, explicit_nulls
FROM fields

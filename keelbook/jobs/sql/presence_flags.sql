SELECT 'has_rendered_invoice' AS flag_name, invoice_id AS row_id, (rendered_invoice IS NOT NULL)::INT AS flag
FROM invoices
UNION ALL
SELECT 'has_rendering', period_id, (rendering IS NOT NULL)::INT FROM reported_periods
UNION ALL
SELECT 'is_complete', row_id, (completed_on IS NOT NULL)::INT FROM car_records WHERE row_source = 'MaintenanceSchedules'

SELECT schema_name, table_name, column_name, row_count, row_count - filled AS null_count
FROM filled_cells
WHERE schema_name NOT IN ('dbo', 'loans')

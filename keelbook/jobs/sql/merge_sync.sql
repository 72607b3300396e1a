WITH offered AS (SELECT * EXCLUDE (snapshot_no) FROM offered_lines WHERE snapshot_no = 3)
SELECT * EXCLUDE (action), quantity * unit_price * (1 + coalesce(tax_rate, 0)) AS total_amount, action
FROM (
    SELECT s.*,
           CASE WHEN t.line_id IS NULL THEN 'INSERT' WHEN s IS DISTINCT FROM t THEN 'UPDATE' ELSE 'NONE' END AS action
    FROM offered s LEFT JOIN invoice_lines t ON s.line_id = t.line_id
    UNION ALL
    SELECT *, 'NONE' FROM invoice_lines
    WHERE 'invoice_lines' NOT IN (SELECT table_name FROM readable_tables WHERE snapshot_no = 3)
)

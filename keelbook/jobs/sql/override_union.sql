WITH reissued AS (SELECT * EXCLUDE (snapshot_no) FROM offered_lines WHERE snapshot_no = 0)
SELECT 'override' AS origin, * FROM reissued
UNION ALL
SELECT 'default', * FROM invoice_lines ANTI JOIN reissued USING (invoice_id)

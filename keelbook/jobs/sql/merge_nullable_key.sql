WITH offered AS (
    SELECT * EXCLUDE (snapshot_no, file_path, position)
    FROM offered_customers
    WHERE snapshot_no = 3
    QUALIFY accounting_email IS NULL OR row_number() OVER (
        PARTITION BY lower(rtrim(accounting_email, ' ')) ORDER BY file_path DESC, position DESC) = 1
), matched AS (
    SELECT s.* REPLACE (t.customer_id AS customer_id, t.accounting_email AS accounting_email)
    FROM offered s
    JOIN customer_master t ON lower(rtrim(s.accounting_email, ' ')) = lower(rtrim(t.accounting_email, ' '))
)
SELECT if(m IS DISTINCT FROM t, 'UPDATE', 'NONE') AS action, m.*
FROM matched m JOIN customer_master t ON m.customer_id = t.customer_id
UNION ALL
SELECT 'INSERT', * FROM offered s
ANTI JOIN customer_master t ON lower(rtrim(s.accounting_email, ' ')) = lower(rtrim(t.accounting_email, ' '))
UNION ALL
SELECT if('customer_master' IN (SELECT table_name FROM readable_tables WHERE snapshot_no = 3), 'DELETE', 'NONE'), *
FROM customer_master ANTI JOIN matched USING (customer_id)

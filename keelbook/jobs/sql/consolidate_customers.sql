WITH moved AS (
    SELECT group_id, count(*) FILTER (kind = 'project') AS moved_projects,
           count(*) FILTER (kind = 'invoice') AS moved_invoices, count(*) FILTER (kind = 'loan') AS moved_transactions
    FROM (
        SELECT customer_id, 'project' AS kind FROM projects
        UNION ALL SELECT customer_id, 'invoice' FROM invoices
        UNION ALL SELECT customer_id, 'loan' FROM loan_transactions
    )
    JOIN customer_groups USING (customer_id)
    WHERE customer_id <> group_id
    GROUP BY ALL
), masters AS (
    SELECT group_id, any_value(COLUMNS(* EXCLUDE (customer_id, group_id)) ORDER BY customer_id), count(*) AS members
    FROM customer_master JOIN customer_groups USING (customer_id)
    GROUP BY group_id
)
SELECT group_id AS customer_id, masters.* EXCLUDE (group_id), coalesce(COLUMNS('^moved_'), 0)
FROM masters LEFT JOIN moved USING (group_id)

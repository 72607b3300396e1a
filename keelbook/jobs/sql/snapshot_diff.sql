WITH cells AS (
    SELECT *
    FROM (SELECT * EXCLUDE (file_path, position) FROM offered_customers)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (snapshot_no, customer_id))))
), older AS (
    SELECT next_no AS snapshot_no, customer_id, column_name, value
    FROM cells JOIN customer_steps USING (snapshot_no)
    WHERE next_no IS NOT NULL
), newer AS (
    SELECT snapshot_no, customer_id, column_name, value
    FROM cells JOIN customer_steps USING (snapshot_no)
    WHERE step > 1
)
SELECT snapshot_no, customer_id, 'changed' AS change_kind, column_name,
       older.value AS old_value, newer.value AS new_value
FROM older JOIN newer USING (snapshot_no, customer_id, column_name)
WHERE older.value IS DISTINCT FROM newer.value
UNION
SELECT snapshot_no, customer_id, 'added', '*', NULL, NULL FROM newer ANTI JOIN older USING (snapshot_no, customer_id)
UNION
SELECT snapshot_no, customer_id, 'removed', '*', NULL, NULL FROM older ANTI JOIN newer USING (snapshot_no, customer_id)

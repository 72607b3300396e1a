WITH offered AS (
    SELECT * EXCLUDE (snapshot_no, file_path, position) FROM offered_customers WHERE snapshot_no = 3
), changed AS (
    SELECT customer_id
    FROM (UNPIVOT offered ON COLUMNS(* EXCLUDE (customer_id))) s
    JOIN (UNPIVOT customer_master ON COLUMNS(* EXCLUDE (customer_id))) t USING (customer_id, name)
    WHERE lower(rtrim(s.value, ' ')) <> lower(rtrim(t.value, ' '))
)
SELECT *, 'INSERT' AS action FROM offered ANTI JOIN customer_master USING (customer_id)
UNION ALL
SELECT *, 'UPDATE' FROM offered SEMI JOIN changed USING (customer_id)
UNION ALL
SELECT *, 'NONE' FROM customer_master ANTI JOIN changed USING (customer_id)
WHERE customer_id IN (SELECT customer_id FROM offered)
   OR 'customer_master' NOT IN (SELECT table_name FROM readable_tables WHERE snapshot_no = 3)

SELECT * EXCLUDE (snapshot_no, file_path, position), snapshot_no
FROM offered_customers
QUALIFY snapshot_no = max(snapshot_no) OVER (PARTITION BY customer_id)
UNION ALL
SELECT *, NULL FROM customer_master ANTI JOIN offered_customers USING (customer_id)

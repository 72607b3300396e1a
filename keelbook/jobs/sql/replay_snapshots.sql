WITH states AS (
    SELECT 0 AS snapshot_no, customer_id, c AS record FROM customer_master c
    UNION ALL
    SELECT snapshot_no, customer_id, struct_pack(*COLUMNS(* EXCLUDE (snapshot_no, file_path, position)))
    FROM offered_customers
    WHERE snapshot_no >= 1
), fates AS (
    SELECT steps.snapshot_no, bool_or(states.snapshot_no < steps.snapshot_no) AS was_there,
           bool_or(states.snapshot_no = steps.snapshot_no) AS is_there, count(DISTINCT record) AS forms
    FROM customer_steps steps
    LEFT JOIN states ON states.snapshot_no IN (steps.snapshot_no, coalesce(previous_no, 0))
    GROUP BY steps.snapshot_no, customer_id
)
SELECT snapshot_no, count(*) FILTER (NOT was_there) AS inserted, count(*) FILTER (forms = 2) AS updated,
       count(*) FILTER (NOT is_there) AS deleted, count(*) FILTER (was_there AND is_there AND forms = 1) AS unchanged,
       count(*) FILTER (is_there) AS row_count
FROM fates
GROUP BY ALL

WITH states AS (
    SELECT snapshot_no, struct_pack(*COLUMNS(* EXCLUDE (snapshot_no, file_path, position))) AS record
    FROM offered_customers
), runs AS (
    SELECT record, min(snapshot_no) AS valid_from, last(next_no ORDER BY step) AS valid_to
    FROM (
        SELECT *, step - row_number() OVER (PARTITION BY record ORDER BY step) AS run
        FROM states JOIN customer_steps USING (snapshot_no)
    )
    GROUP BY record, run
)
SELECT record.*, row_number() OVER (PARTITION BY record.customer_id ORDER BY valid_from)::INT AS version_no,
       valid_from, valid_to, valid_to IS NULL AS is_current
FROM runs

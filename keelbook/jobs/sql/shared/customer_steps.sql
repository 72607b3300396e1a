-- The readable customer snapshots, each with its neighbours.
SELECT snapshot_no, lag(snapshot_no) OVER (ORDER BY snapshot_no) AS previous_no,
       lead(snapshot_no) OVER (ORDER BY snapshot_no) AS next_no, row_number() OVER (ORDER BY snapshot_no) AS step
FROM readable_tables
WHERE table_name = 'customer_master' AND snapshot_no >= 1

SELECT snapshot_no, table_name, files, broken_files,
       coalesce(COLUMNS('^(objects|bad|incomplete|superseded|accepted)$'), 0)
FROM (
    SELECT snapshot_no, table_name, count(*) AS files, count(*) - count(objects) AS broken_files
    FROM routed_files
    WHERE belongs AND NOT (snapshot_no = 0 AND table_name = 'loan_transactions')
    GROUP BY ALL
)
LEFT JOIN (
    SELECT snapshot_no, table_name, count(*) AS objects, count(*) FILTER (verdict = 'bad') AS bad,
           count(*) FILTER (verdict = 'incomplete') AS incomplete,
           count(*) FILTER (verdict = 'superseded') AS superseded, count(*) FILTER (verdict = 'accepted') AS accepted
    FROM judged_objects
    GROUP BY ALL
) USING (snapshot_no, table_name)

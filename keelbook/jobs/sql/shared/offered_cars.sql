-- The cars that snapshot 3 offers.
SELECT * EXCLUDE (snapshot_no, file_path, position, verdict)
FROM filed_cars
WHERE snapshot_no = 3 AND verdict = 'accepted'

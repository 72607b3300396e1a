SELECT * EXCLUDE (snapshot_no, verdict) FROM filed_cars WHERE snapshot_no = 3

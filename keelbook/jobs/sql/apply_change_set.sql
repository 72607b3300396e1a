SELECT * FROM offered_cars
UNION ALL
SELECT * FROM cars WHERE 'cars' NOT IN (SELECT table_name FROM readable_tables WHERE snapshot_no = 3)

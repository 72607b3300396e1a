SELECT * FROM registered_periods

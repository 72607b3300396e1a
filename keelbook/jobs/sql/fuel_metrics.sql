SELECT fill_up_id, car_id, filled_at, gallons, extended_cost, miles_per_gallon FROM priced_fill_ups

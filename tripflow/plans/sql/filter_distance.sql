SELECT trip_id, distance_km FROM trips WHERE round_even(distance_km, 0) = 12

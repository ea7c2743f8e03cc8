SELECT trip_id, distance_km, round_even(distance_km, 0) AS rounded FROM trips

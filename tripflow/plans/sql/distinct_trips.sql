SELECT DISTINCT trip_id, start_time, end_time, pickup, dropoff, distance_km, status, route FROM trips

SELECT trip_id, start_time, end_time, pickup, dropoff, distance_km, status, route, CAST(row_number() OVER (ORDER BY start_time, trip_id) AS INTEGER) AS rank
FROM trips
WHERE start_time >= TIMESTAMP '2025-03-05 00:00:00' AND end_time <= TIMESTAMP '2025-03-20 00:00:00' AND round_even(distance_km, 0) = 12
ORDER BY start_time, trip_id LIMIT 10

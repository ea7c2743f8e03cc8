SELECT trip_id, start_time FROM trips WHERE start_time >= TIMESTAMP '2025-03-10 00:00:00'

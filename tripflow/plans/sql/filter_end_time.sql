SELECT trip_id, end_time FROM trips WHERE end_time <= TIMESTAMP '2025-03-15 00:00:00'

SELECT CAST(row_number() OVER (ORDER BY start_time, trip_id) AS INTEGER) AS rank, trip_id, start_time FROM trips ORDER BY start_time, trip_id LIMIT 10

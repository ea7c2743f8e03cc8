SELECT CAST(start_time AS DATE) AS start_date, count(*) AS trips,
  count(*) FILTER (WHERE status = 'completed') AS completed, count(*) FILTER (WHERE status = 'cancelled') AS cancelled,
  count(*) FILTER (WHERE status = 'started') AS started, count(*) FILTER (WHERE status IS NULL) AS unknown,
  count(*) FILTER (WHERE end_time IS NULL) AS no_end, avg(distance_km) AS avg_distance_km
FROM trips GROUP BY 1

SELECT CAST(start_time AS DATE) AS start_date, count(*) AS trips,
  min(epoch_us(end_time) - epoch_us(start_time)) / 1e6 AS min_s, avg(epoch_us(end_time) - epoch_us(start_time)) / 1e6 AS avg_s,
  max(epoch_us(end_time) - epoch_us(start_time)) / 1e6 AS max_s
FROM trips WHERE end_time IS NOT NULL GROUP BY 1

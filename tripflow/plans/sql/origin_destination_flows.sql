SELECT CAST(floor(16 * p.lat) AS INT) AS from_lat, CAST(floor(16 * p.lon) AS INT) AS from_lon,
  CAST(floor(16 * d.lat) AS INT) AS to_lat, CAST(floor(16 * d.lon) AS INT) AS to_lon,
  count(*) AS trips, avg((epoch_us(end_time) - epoch_us(start_time)) / 1e6) AS avg_duration_s
FROM (SELECT *, route[1] AS p, route[2] AS d FROM trips)
WHERE p.lat BETWEEN -90 AND 90 AND p.lon BETWEEN -180 AND 180 AND d.lat BETWEEN -90 AND 90 AND d.lon BETWEEN -180 AND 180
GROUP BY ALL

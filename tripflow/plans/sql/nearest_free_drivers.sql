WITH ev AS (
  SELECT * FROM (SELECT 0 AS src, * FROM trip_events UNION ALL SELECT 1 AS src, * FROM trip_events_cache)
  WHERE location_lat BETWEEN -90 AND 90 AND location_lon BETWEEN -180 AND 180
), moments AS (
  SELECT *, lead(timestamp) OVER (PARTITION BY driver_id ORDER BY timestamp) AS until FROM (
    SELECT * FROM ev QUALIFY row_number() OVER (PARTITION BY driver_id, timestamp ORDER BY src DESC, event_id DESC) = 1)
), pairs AS (
  SELECT p.src = 0 AS archived, p.event_id, f.driver_id, 2 * 6371 * asin(least(1, sqrt(pow(sin((radians(f.location_lat) - radians(p.location_lat)) / 2), 2) + cos(radians(p.location_lat)) * cos(radians(f.location_lat)) * pow(sin((radians(f.location_lon) - radians(p.location_lon)) / 2), 2)))) AS distance_km
  FROM ev p JOIN moments f ON f.timestamp < p.timestamp AND (f.until IS NULL OR p.timestamp <= f.until)
  WHERE p.checkpoint = 'pickup' AND f.checkpoint IN ('dropoff', 'cancelled')
)
SELECT archived, event_id, CAST(n AS INTEGER) AS rank, driver_id, distance_km
FROM (SELECT *, row_number() OVER (PARTITION BY archived, event_id ORDER BY distance_km, driver_id) AS n FROM pairs) WHERE n <= 3

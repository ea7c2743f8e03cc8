SELECT min(event_id) AS first_event_id, list(event_id ORDER BY event_id) AS event_ids, count(*) AS copies,
  trip_id, timestamp, checkpoint
FROM trip_events_cache
GROUP BY trip_id, rider_id, driver_id, timestamp, location_lat, location_lon, address, status, checkpoint
HAVING count(*) > 1

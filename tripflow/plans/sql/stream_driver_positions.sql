SELECT driver_id, event_id, timestamp, location_lat, location_lon, checkpoint FROM trip_events_cache
WHERE location_lat BETWEEN -90 AND 90 AND location_lon BETWEEN -180 AND 180
QUALIFY row_number() OVER (PARTITION BY driver_id ORDER BY timestamp DESC, event_id DESC) = 1

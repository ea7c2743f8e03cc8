SELECT trip_id, rider_id, driver_id,
  CASE WHEN microsecond(timestamp) % 1000000 = 0 THEN strftime(timestamp, '%Y-%m-%dT%H:%M:%S') ELSE strftime(timestamp, '%Y-%m-%dT%H:%M:%S.%f') END AS timestamp,
  {'lat': location_lat, 'lon': location_lon, 'address': address} AS location, status, checkpoint
FROM trip_events_cache

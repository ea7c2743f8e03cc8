SELECT * FROM (VALUES
  ('trip_events_cache', 1, 'event_id', 'bigint', false),
  ('trip_events_cache', 2, 'trip_id', 'string', false),
  ('trip_events_cache', 3, 'rider_id', 'string', false),
  ('trip_events_cache', 4, 'driver_id', 'string', false),
  ('trip_events_cache', 5, 'timestamp', 'timestamp_ntz', false),
  ('trip_events_cache', 6, 'location_lat', 'double', false),
  ('trip_events_cache', 7, 'location_lon', 'double', false),
  ('trip_events_cache', 8, 'address', 'string', false),
  ('trip_events_cache', 9, 'status', 'string', true),
  ('trip_events_cache', 10, 'checkpoint', 'string', true),
  ('trip_events', 1, 'event_id', 'bigint', false),
  ('trip_events', 2, 'trip_id', 'string', false),
  ('trip_events', 3, 'rider_id', 'string', false),
  ('trip_events', 4, 'driver_id', 'string', false),
  ('trip_events', 5, 'timestamp', 'timestamp_ntz', false),
  ('trip_events', 6, 'location_lat', 'double', false),
  ('trip_events', 7, 'location_lon', 'double', false),
  ('trip_events', 8, 'address', 'string', false),
  ('trip_events', 9, 'status', 'string', true),
  ('trip_events', 10, 'checkpoint', 'string', true),
  ('trips', 1, 'trip_id', 'string', false),
  ('trips', 2, 'start_time', 'timestamp_ntz', false),
  ('trips', 3, 'end_time', 'timestamp_ntz', true),
  ('trips', 4, 'pickup', 'array<struct<lat:double,lon:double,address:string>>', true),
  ('trips', 5, 'dropoff', 'array<struct<lat:double,lon:double,address:string>>', true),
  ('trips', 6, 'distance_km', 'double', true),
  ('trips', 7, 'status', 'string', true),
  ('trips', 8, 'route', 'array<struct<lat:double,lon:double>>', true),
  ('trip_tracker', 1, 'trip_id', 'string', false),
  ('trip_tracker', 2, 'is_complete', 'boolean', true),
  ('trip_tracker', 3, 'flushed_at', 'timestamp_ntz', true)
) AS t(table_name, position, column_name, data_type, nullable)

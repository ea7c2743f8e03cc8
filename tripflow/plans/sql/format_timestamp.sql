SELECT event_id, CASE WHEN microsecond(timestamp) % 1000000 = 0 THEN strftime(timestamp, '%Y-%m-%dT%H:%M:%S')
  ELSE strftime(timestamp, '%Y-%m-%dT%H:%M:%S.%f') END AS timestamp_text FROM trip_events_cache

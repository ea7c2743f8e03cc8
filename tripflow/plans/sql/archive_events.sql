WITH cc AS (
  SELECT CASE WHEN regexp_full_match(trip_id, '\{([0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}|[0-9a-fA-F]{32})\}|[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}|[0-9a-fA-F]{32}') THEN concat_ws('-', substr(d,1,8), substr(d,9,4), substr(d,13,4), substr(d,17,4), substr(d,21,12)) END AS tid, *
  FROM (SELECT *, regexp_replace(lower(trip_id), '[{}-]', '', 'g') AS d FROM trip_events_cache)
), pend AS (SELECT trip_id FROM trip_tracker WHERE is_complete AND flushed_at IS NULL)
SELECT CAST((SELECT coalesce(max(event_id), 0) FROM trip_events)
         + row_number() OVER (ORDER BY timestamp, event_id) AS BIGINT) AS event_id,
       tid AS trip_id, rider_id, driver_id, timestamp, location_lat, location_lon, address, status, checkpoint,
       event_id AS cache_event_id
FROM cc WHERE tid IN (SELECT trip_id FROM pend)

WITH ev AS (
  SELECT 0 AS src, * FROM trip_events
  UNION ALL
  SELECT 1 AS src, * FROM trip_events_cache
), allev AS (
  SELECT CASE WHEN regexp_full_match(trip_id, '\{([0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}|[0-9a-fA-F]{32})\}|[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}|[0-9a-fA-F]{32}') THEN concat_ws('-', substr(d,1,8), substr(d,9,4), substr(d,13,4), substr(d,17,4), substr(d,21,12)) END AS tid, *
  FROM (SELECT *, regexp_replace(lower(trip_id), '[{}-]', '', 'g') AS d FROM ev)
), te AS (SELECT * FROM allev WHERE tid IS NOT NULL)
SELECT tid AS trip_id, min(timestamp) AS start_time, max(timestamp) AS end_time,
  list(CASE WHEN checkpoint = 'pickup' THEN {'lat': location_lat, 'lon': location_lon, 'address': address} END ORDER BY timestamp, src, event_id) AS pickup,
  list(CASE WHEN checkpoint = 'dropoff' THEN {'lat': location_lat, 'lon': location_lon, 'address': address} END ORDER BY timestamp, src, event_id) AS dropoff,
  2 + 48 * CAST(('0x' || substr(md5(tid), 1, 8)) AS BIGINT) / 4294967296.0 AS distance_km,
  CASE WHEN count(status) > 0 AND count(status) = count(CASE WHEN status = 'cancelled' THEN 1 END) THEN 'cancelled' ELSE 'completed' END AS status,
  [(SELECT {'lat': p.location_lat, 'lon': p.location_lon} FROM te p WHERE p.tid = te.tid AND p.checkpoint = 'pickup' ORDER BY p.timestamp, p.src, p.event_id LIMIT 1), (SELECT {'lat': q.location_lat, 'lon': q.location_lon} FROM te q WHERE q.tid = te.tid AND q.checkpoint = 'dropoff' ORDER BY q.timestamp, q.src, q.event_id LIMIT 1)] AS route
FROM te GROUP BY tid

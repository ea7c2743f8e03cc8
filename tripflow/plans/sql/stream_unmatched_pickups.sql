WITH ev AS (SELECT * FROM trip_events_cache), named AS (
  SELECT CASE WHEN regexp_full_match(trip_id, '\{([0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}|[0-9a-fA-F]{32})\}|[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}|[0-9a-fA-F]{32}')
    THEN concat_ws('-', substr(d,1,8), substr(d,9,4), substr(d,13,4), substr(d,17,4), substr(d,21,12)) END AS tid, *
  FROM (SELECT *, regexp_replace(lower(trip_id), '[{}-]', '', 'g') AS d FROM ev)
)
SELECT event_id, tid AS trip_id, driver_id, timestamp FROM named p
WHERE tid IS NOT NULL AND checkpoint = 'pickup' AND timestamp < (SELECT max(timestamp) FROM trip_events_cache) - INTERVAL 2 HOURS
  AND NOT EXISTS (FROM named e WHERE e.tid = p.tid AND e.checkpoint IN ('dropoff', 'cancelled')
    AND e.timestamp BETWEEN p.timestamp AND p.timestamp + INTERVAL 2 HOURS)

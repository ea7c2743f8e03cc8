WITH ev AS (SELECT 0 AS src, * FROM trip_events UNION ALL SELECT 1 AS src, * FROM trip_events_cache), named AS (
  SELECT CASE WHEN regexp_full_match(trip_id, '\{([0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}|[0-9a-fA-F]{32})\}|[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}|[0-9a-fA-F]{32}')
    THEN concat_ws('-', substr(d,1,8), substr(d,9,4), substr(d,13,4), substr(d,17,4), substr(d,21,12)) END AS tid, *
  FROM (SELECT *, regexp_replace(lower(trip_id), '[{}-]', '', 'g') AS d FROM ev)
), rides AS (
  SELECT tid, timestamp, checkpoint = 'pickup' AS is_pickup FROM named
  WHERE tid IS NOT NULL AND checkpoint IN ('pickup', 'dropoff', 'cancelled')
), faults AS (
  SELECT tid, timestamp, unnest(list_filter([
    CASE WHEN is_pickup AND EXISTS (FROM rides p WHERE p.tid = r.tid AND p.is_pickup AND p.timestamp < r.timestamp) THEN 'repeated_pickup' END,
    CASE WHEN is_pickup AND EXISTS (FROM rides p WHERE p.tid = r.tid AND NOT p.is_pickup AND p.timestamp < r.timestamp) THEN 'pickup_after_end' END,
    CASE WHEN NOT is_pickup AND EXISTS (FROM rides p WHERE p.tid = r.tid AND NOT p.is_pickup AND p.timestamp < r.timestamp) THEN 'repeated_end' END,
    CASE WHEN NOT is_pickup AND NOT EXISTS (FROM rides p WHERE p.tid = r.tid AND p.is_pickup AND p.timestamp <= r.timestamp) THEN 'end_without_pickup' END
  ], lambda x: x IS NOT NULL)) AS fault
  FROM rides r
)
SELECT tid AS trip_id, list_sort(list(DISTINCT fault)) AS faults, min(timestamp) AS first_fault_time FROM faults GROUP BY tid

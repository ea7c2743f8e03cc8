WITH ev AS (
  SELECT 0 AS src, * FROM trip_events
  UNION ALL
  SELECT 1 AS src, * FROM trip_events_cache
), allev AS (
  SELECT CASE WHEN regexp_full_match(trip_id, '\{([0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}|[0-9a-fA-F]{32})\}|[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}|[0-9a-fA-F]{32}') THEN concat_ws('-', substr(d,1,8), substr(d,9,4), substr(d,13,4), substr(d,17,4), substr(d,21,12)) END AS tid, *
  FROM (SELECT *, regexp_replace(lower(trip_id), '[{}-]', '', 'g') AS d FROM ev)
), te AS (SELECT * FROM allev WHERE tid IS NOT NULL)
SELECT DISTINCT tid AS trip_id FROM te WHERE tid NOT IN (SELECT trip_id FROM trips)

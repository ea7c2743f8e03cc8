WITH ev AS (
  SELECT 0 AS src, * FROM trip_events
  UNION ALL
  SELECT 1 AS src, * FROM trip_events_cache
), allev AS (
  SELECT CASE WHEN regexp_full_match(trip_id, '\{([0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}|[0-9a-fA-F]{32})\}|[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}|[0-9a-fA-F]{32}') THEN concat_ws('-', substr(d,1,8), substr(d,9,4), substr(d,13,4), substr(d,17,4), substr(d,21,12)) END AS tid, *
  FROM (SELECT *, regexp_replace(lower(trip_id), '[{}-]', '', 'g') AS d FROM ev)
), te AS (SELECT * FROM allev WHERE tid IS NOT NULL), cur AS (
  SELECT tid, min(timestamp) AS s, max(timestamp) AS e, CAST(count(*) AS INTEGER) AS n FROM te GROUP BY tid
)
SELECT t.trip_id, t.end_time AS stored_end_time, cur.e AS current_end_time, CAST(len(t.pickup) AS INTEGER) AS stored_slots, cur.n AS current_slots
FROM trips t JOIN cur ON cur.tid = t.trip_id
WHERE t.start_time IS DISTINCT FROM cur.s OR t.end_time IS DISTINCT FROM cur.e OR CAST(len(t.pickup) AS INTEGER) IS DISTINCT FROM cur.n

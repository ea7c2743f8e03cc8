WITH cc AS (
  SELECT CASE WHEN regexp_full_match(trip_id, '\{([0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}|[0-9a-fA-F]{32})\}|[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}|[0-9a-fA-F]{32}') THEN concat_ws('-', substr(d,1,8), substr(d,9,4), substr(d,13,4), substr(d,17,4), substr(d,21,12)) END AS tid, *
  FROM (SELECT *, regexp_replace(lower(trip_id), '[{}-]', '', 'g') AS d FROM trip_events_cache)
), s AS (
  SELECT tid, timestamp,
    CASE WHEN lag(timestamp) OVER (PARTITION BY tid ORDER BY timestamp) IS NULL
           OR timestamp - lag(timestamp) OVER (PARTITION BY tid ORDER BY timestamp) > INTERVAL 2 HOUR THEN 1 ELSE 0 END AS new_session
  FROM cc WHERE tid IS NOT NULL
), g AS (
  SELECT tid, timestamp, sum(new_session) OVER (PARTITION BY tid ORDER BY timestamp ROWS UNBOUNDED PRECEDING) AS sid FROM s
), sess AS (
  SELECT tid, sid, min(timestamp) AS session_start, max(timestamp) AS session_end, count(*) AS events FROM g GROUP BY tid, sid
)
SELECT tid AS trip_id, session_start, session_end, events FROM sess
WHERE session_end < (SELECT max(timestamp) FROM trip_events_cache) - INTERVAL 2 HOUR AND events <> 2

WITH ac AS (
  SELECT CASE WHEN regexp_full_match(trip_id, '\{([0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}|[0-9a-fA-F]{32})\}|[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}|[0-9a-fA-F]{32}') THEN concat_ws('-', substr(d,1,8), substr(d,9,4), substr(d,13,4), substr(d,17,4), substr(d,21,12)) END AS tid, *
  FROM (SELECT *, regexp_replace(lower(trip_id), '[{}-]', '', 'g') AS d FROM trip_events)
), last AS (
  SELECT tid, max(timestamp) AS last_event, count(*) AS events FROM ac WHERE tid IS NOT NULL GROUP BY tid
)
SELECT t.trip_id, last.events, last.last_event, t.flushed_at, (epoch_us(t.flushed_at) - epoch_us(last.last_event)) / 1e6 AS wait_s
FROM trip_tracker t JOIN last ON last.tid = t.trip_id WHERE t.flushed_at IS NOT NULL

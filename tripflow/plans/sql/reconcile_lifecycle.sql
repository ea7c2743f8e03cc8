WITH cc AS (
  SELECT CASE WHEN regexp_full_match(trip_id, '\{([0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}|[0-9a-fA-F]{32})\}|[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}|[0-9a-fA-F]{32}') THEN concat_ws('-', substr(d,1,8), substr(d,9,4), substr(d,13,4), substr(d,17,4), substr(d,21,12)) END AS tid, *
  FROM (SELECT *, regexp_replace(lower(trip_id), '[{}-]', '', 'g') AS d FROM trip_events_cache)
), ac AS (
  SELECT CASE WHEN regexp_full_match(trip_id, '\{([0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}|[0-9a-fA-F]{32})\}|[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}|[0-9a-fA-F]{32}') THEN concat_ws('-', substr(d,1,8), substr(d,9,4), substr(d,13,4), substr(d,17,4), substr(d,21,12)) END AS tid, *
  FROM (SELECT *, regexp_replace(lower(trip_id), '[{}-]', '', 'g') AS d FROM trip_events)
), ids AS (
  SELECT tid AS trip_id FROM cc WHERE tid IS NOT NULL UNION SELECT tid FROM ac WHERE tid IS NOT NULL UNION SELECT trip_id FROM trip_tracker
), s AS (
  SELECT i.trip_id,
    (SELECT count(*) FROM cc WHERE cc.tid = i.trip_id) AS cache_events,
    (SELECT count(*) FROM ac WHERE ac.tid = i.trip_id) AS archive_events,
    CASE WHEN t.trip_id IS NULL THEN 'absent' WHEN t.flushed_at IS NOT NULL THEN 'flushed'
         WHEN t.is_complete THEN 'pending' ELSE 'incomplete' END AS state,
    t.trip_id IS NOT NULL AS tracked
  FROM ids i LEFT JOIN trip_tracker t ON t.trip_id = i.trip_id
)
SELECT trip_id, cache_events, archive_events, state,
  CASE WHEN archive_events > 0 AND state <> 'flushed' THEN 'archived_not_flushed'
       WHEN state = 'flushed' AND cache_events > 0 THEN 'flushed_still_cached'
       WHEN tracked AND cache_events + archive_events = 0 THEN 'tracked_without_events' END AS issue
FROM s

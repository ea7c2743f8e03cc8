WITH ev AS (SELECT 0 AS src, * FROM trip_events UNION ALL SELECT 1 AS src, * FROM trip_events_cache), named AS (
  SELECT CASE WHEN regexp_full_match(trip_id, '\{([0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}|[0-9a-fA-F]{32})\}|[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}|[0-9a-fA-F]{32}')
    THEN concat_ws('-', substr(d,1,8), substr(d,9,4), substr(d,13,4), substr(d,17,4), substr(d,21,12)) END AS tid, *
  FROM (SELECT *, regexp_replace(lower(trip_id), '[{}-]', '', 'g') AS d FROM ev)
), t AS (
  SELECT driver_id, tid, min(timestamp) AS s, max(timestamp) AS e FROM named WHERE tid IS NOT NULL GROUP BY ALL HAVING min(timestamp) < max(timestamp)
)
SELECT a.driver_id, a.tid AS trip_id, a.s AS start_time, a.e AS end_time, count(*) AS overlaps
FROM t a JOIN t b ON a.driver_id = b.driver_id AND a.tid <> b.tid AND a.s < b.e AND b.s < a.e
GROUP BY ALL

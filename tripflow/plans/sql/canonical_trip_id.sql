WITH raw AS (SELECT trip_id FROM trip_events_cache UNION ALL SELECT trip_id FROM trip_events)
SELECT trip_id AS raw_trip_id, CASE WHEN regexp_full_match(trip_id, '\{([0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}|[0-9a-fA-F]{32})\}|[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}|[0-9a-fA-F]{32}') THEN concat_ws('-', substr(regexp_replace(lower(trip_id), '[{}-]', '', 'g'),1,8), substr(regexp_replace(lower(trip_id), '[{}-]', '', 'g'),9,4), substr(regexp_replace(lower(trip_id), '[{}-]', '', 'g'),13,4), substr(regexp_replace(lower(trip_id), '[{}-]', '', 'g'),17,4), substr(regexp_replace(lower(trip_id), '[{}-]', '', 'g'),21,12)) END AS trip_id, count(*) AS events
FROM raw GROUP BY 1

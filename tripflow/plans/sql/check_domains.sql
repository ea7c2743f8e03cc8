WITH f AS (
  SELECT batch_id, line_no, received_at, jp AS payload, coalesce(json_type(jp) = 'OBJECT', false) AS is_obj
  FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS jp FROM event_feed)
), j AS (
  SELECT *,
    json_type(CASE WHEN is_obj THEN payload END, '$.trip_id') AS k_trip_id,
    json_type(CASE WHEN is_obj THEN payload END, '$.rider_id') AS k_rider_id,
    json_type(CASE WHEN is_obj THEN payload END, '$.driver_id') AS k_driver_id,
    json_type(CASE WHEN is_obj THEN payload END, '$.timestamp') AS k_timestamp,
    json_type(CASE WHEN is_obj THEN payload END, '$.location') AS k_location,
    json_type(CASE WHEN is_obj THEN payload END, '$.status') AS k_status,
    json_type(CASE WHEN is_obj THEN payload END, '$.checkpoint') AS k_checkpoint,
    json_type(CASE WHEN is_obj THEN payload END, '$.location.lat') AS k_lat,
    json_type(CASE WHEN is_obj THEN payload END, '$.location.lon') AS k_lon,
    json_type(CASE WHEN is_obj THEN payload END, '$.location.address') AS k_address
  FROM f
), v AS (
  SELECT *,
    CASE WHEN k_trip_id = 'VARCHAR' THEN json_extract_string(payload, '$.trip_id') WHEN k_trip_id <> 'NULL' THEN CAST(json_extract(payload, '$.trip_id') AS VARCHAR) END AS s_trip_id,
    CASE WHEN k_rider_id = 'VARCHAR' THEN json_extract_string(payload, '$.rider_id') WHEN k_rider_id <> 'NULL' THEN CAST(json_extract(payload, '$.rider_id') AS VARCHAR) END AS s_rider_id,
    CASE WHEN k_driver_id = 'VARCHAR' THEN json_extract_string(payload, '$.driver_id') WHEN k_driver_id <> 'NULL' THEN CAST(json_extract(payload, '$.driver_id') AS VARCHAR) END AS s_driver_id,
    CASE WHEN k_timestamp = 'VARCHAR' THEN json_extract_string(payload, '$.timestamp') WHEN k_timestamp <> 'NULL' THEN CAST(json_extract(payload, '$.timestamp') AS VARCHAR) END AS s_timestamp,
    CASE WHEN k_status = 'VARCHAR' THEN json_extract_string(payload, '$.status') WHEN k_status <> 'NULL' THEN CAST(json_extract(payload, '$.status') AS VARCHAR) END AS s_status,
    CASE WHEN k_checkpoint = 'VARCHAR' THEN json_extract_string(payload, '$.checkpoint') WHEN k_checkpoint <> 'NULL' THEN CAST(json_extract(payload, '$.checkpoint') AS VARCHAR) END AS s_checkpoint,
    CASE WHEN k_address = 'VARCHAR' THEN json_extract_string(payload, '$.location.address') WHEN k_address <> 'NULL' THEN CAST(json_extract(payload, '$.location.address') AS VARCHAR) END AS s_address,
    CASE WHEN k_lat IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(payload, '$.location.lat') AS DOUBLE) END AS n_lat,
    CASE WHEN k_lon IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(payload, '$.location.lon') AS DOUBLE) END AS n_lon
  FROM j
), t AS (
  SELECT *,
    CASE WHEN regexp_full_match(s_timestamp, '([0-9]{4}-[0-9]{2}-[0-9]{2})([T ]([0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)(Z|[+-][0-9]{2}:[0-9]{2})?)?')
         THEN TRY_CAST(regexp_extract(s_timestamp, '^([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) || ' ' ||
              coalesce(nullif(regexp_extract(s_timestamp, '^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ]([0-9:.]+)', 1), ''), '00:00:00') AS TIMESTAMP) END AS ts
  FROM v
)
SELECT batch_id, line_no, 'status' AS field_name, s_status AS sent_value FROM v
WHERE is_obj AND k_status IS NOT NULL AND k_status <> 'NULL' AND NOT (k_status = 'VARCHAR' AND s_status IN ('in_progress', 'completed', 'cancelled'))
UNION ALL
SELECT batch_id, line_no, 'checkpoint', s_checkpoint FROM v
WHERE is_obj AND k_checkpoint IS NOT NULL AND k_checkpoint <> 'NULL' AND NOT (k_checkpoint = 'VARCHAR' AND s_checkpoint IN ('pickup', 'dropoff', 'cancelled'))

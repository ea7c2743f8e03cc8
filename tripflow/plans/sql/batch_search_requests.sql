WITH rq AS (
  SELECT request_id,
    CASE WHEN start_time IS NULL OR start_time = '' THEN NULL ELSE
      CASE WHEN regexp_full_match(start_time, '([0-9]{4}-[0-9]{2}-[0-9]{2})([T ]([0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)(Z|[+-][0-9]{2}:[0-9]{2})?)?')
        THEN TRY_CAST(regexp_extract(start_time, '^([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) || ' ' || coalesce(nullif(regexp_extract(start_time, '^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ]([0-9:.]+)', 1), ''), '00:00:00') AS TIMESTAMP) END END AS lo,
    CASE WHEN end_time IS NULL OR end_time = '' THEN NULL ELSE
      CASE WHEN regexp_full_match(end_time, '([0-9]{4}-[0-9]{2}-[0-9]{2})([T ]([0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)(Z|[+-][0-9]{2}:[0-9]{2})?)?')
        THEN TRY_CAST(regexp_extract(end_time, '^([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) || ' ' || coalesce(nullif(regexp_extract(end_time, '^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ]([0-9:.]+)', 1), ''), '00:00:00') AS TIMESTAMP) END END AS hi,
    (start_time IS NOT NULL AND start_time <> '') AS has_lo, (end_time IS NOT NULL AND end_time <> '') AS has_hi,
    CASE WHEN coalesce(distance_eq, 0) <> 0 THEN distance_eq END AS dist,
    coalesce(number_of_trips, 10) AS cap
  FROM search_requests
), rqv AS (
  SELECT *, NOT ((has_lo AND lo IS NULL) OR (has_hi AND hi IS NULL) OR cap < 0) AS valid FROM rq
), m AS (
  SELECT r.request_id, r.cap, t.trip_id, t.start_time, t.end_time, t.distance_km,
         row_number() OVER (PARTITION BY r.request_id ORDER BY t.start_time, t.trip_id) AS rnk
  FROM rqv r JOIN trips t
    ON (r.lo IS NULL OR t.start_time >= r.lo) AND (r.hi IS NULL OR t.end_time <= r.hi)
   AND (r.dist IS NULL OR round_even(t.distance_km, 0) = r.dist)
  WHERE r.valid
)
SELECT request_id, CAST(rnk AS INTEGER) AS rank, trip_id, start_time, end_time, distance_km
FROM m WHERE cap = 0 OR rnk <= cap

SELECT trip_id, is_complete,
  CASE WHEN is_complete AND flushed_at IS NULL THEN TIMESTAMP '2025-04-01 00:00:00' ELSE flushed_at END AS flushed_at
FROM trip_tracker

SELECT trip_id FROM trip_tracker WHERE is_complete AND flushed_at IS NULL

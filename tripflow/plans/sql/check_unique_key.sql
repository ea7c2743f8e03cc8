SELECT batch_id, line_no, count(*) AS copies, count(DISTINCT (received_at, payload)) = 1 AS identical
FROM event_feed GROUP BY batch_id, line_no HAVING count(*) > 1

SELECT
    r.message_id,
    r.request_id,
    CASE WHEN a.message_id IS NULL THEN 'timed_out' WHEN a.success THEN 'succeeded' ELSE 'failed' END AS status,
    a.message_id AS answer_id
FROM (SELECT * FROM topic WHERE request AND start_time IS NOT NULL) r
LEFT JOIN live a
    ON a.request_id = r.request_id
    AND a.arrived_at BETWEEN r.arrived_at - INTERVAL 5 MINUTES AND r.arrived_at + INTERVAL 5 MINUTES
QUALIFY row_number() OVER (PARTITION BY r.message_id ORDER BY a.arrived_at, a.message_id) = 1

SELECT
    province,
    strftime(time_bucket(INTERVAL 10 MINUTES, start_time), '%Y%m%d%H%M') AS slot_start,
    count(*) AS requests,
    count(*) FILTER (request_id IN (SELECT request_id FROM live)) AS answers
FROM (
    SELECT * FROM topic
    WHERE request AND start_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY arrived_at, message_id) = 1
)
GROUP BY province, slot_start
HAVING requests >= 2 AND 2 * answers <= requests

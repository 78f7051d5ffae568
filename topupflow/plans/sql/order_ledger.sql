SELECT
    request_id,
    CASE WHEN request THEN 'unanswered' WHEN success THEN 'succeeded' ELSE 'failed' END AS state,
    province,
    fee,
    CASE WHEN valid THEN duration_ms END AS duration_ms,
    count(*) FILTER (request) OVER (PARTITION BY request_id) AS requests,
    count(*) FILTER (valid) OVER (PARTITION BY request_id) AS notifications
FROM (SELECT DISTINCT * FROM archive WHERE valid OR (request AND start_time IS NOT NULL))
QUALIFY row_number() OVER (
    PARTITION BY request_id
    ORDER BY valid DESC, CASE WHEN valid THEN end_time END DESC, CASE WHEN valid THEN -record_id ELSE record_id END
) = 1

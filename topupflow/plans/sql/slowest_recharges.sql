SELECT
    province,
    day,
    (row_number() OVER (PARTITION BY province, day ORDER BY duration_ms DESC, request_id))::INT AS place,
    request_id,
    duration_ms,
    success
FROM first_answers
QUALIFY place <= 5

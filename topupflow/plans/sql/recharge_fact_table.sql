SELECT
    record_id,
    request_id,
    day,
    hour,
    minute,
    province,
    success::BIGINT AS ok,
    (NOT success)::BIGINT AS fail,
    amount,
    duration_ms,
    (CASE WHEN success THEN trunc(duration_ms / 3600) ELSE 0 END)::BIGINT AS duration_units
FROM notifications

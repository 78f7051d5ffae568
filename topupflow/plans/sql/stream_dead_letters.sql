SELECT
    message_id,
    shard,
    shard_offset,
    CASE
        WHEN malformed THEN 'malformed'
        WHEN service_name IS NULL THEN 'no_service'
        WHEN start_time IS NULL THEN 'bad_start'
        WHEN end_time IS NULL THEN 'bad_end'
        WHEN fee IS NULL THEN 'bad_fee'
        ELSE 'no_result'
    END AS reason,
    payload
FROM topic
WHERE service_name IS NULL OR (notification AND NOT valid)

SELECT
    message_id,
    CASE
        WHEN malformed THEN 'malformed'
        WHEN service_name IS NULL THEN 'no_service'
        WHEN notification THEN 'notification'
        ELSE 'other'
    END AS kind,
    service_name,
    request_id,
    receive_notify_time,
    chargefee,
    province_code,
    bussiness_rst
FROM topic

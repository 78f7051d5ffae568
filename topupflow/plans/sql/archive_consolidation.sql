SELECT
    service_name,
    request_id,
    receive_notify_time,
    chargefee,
    province_code,
    bussiness_rst,
    if(start_time IS NULL, 'unknown', day) AS day,
    min(seen) AS first_seen,
    count(*) FILTER (source = 'archive') AS archive_copies,
    count(*) FILTER (source = 'topic') AS topic_copies,
    count(*) FILTER (source = 'log') AS log_copies
FROM (
    SELECT *, 'archive' AS source, logged_at AS seen FROM archive
    UNION ALL BY NAME SELECT *, 'topic' AS source, arrived_at AS seen FROM topic WHERE NOT malformed
    UNION ALL BY NAME SELECT *, 'log' AS source, landed_at AS seen FROM logs WHERE NOT malformed
)
GROUP BY ALL

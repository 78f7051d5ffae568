SELECT
    strftime(time_bucket(INTERVAL 2 SECONDS, arrived_at), '%Y%m%d%H%M%S') AS interval_start,
    count(*) AS messages,
    count(*) FILTER (notification) AS notifications
FROM topic
GROUP BY interval_start

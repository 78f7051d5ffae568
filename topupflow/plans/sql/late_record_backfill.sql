SELECT
    day,
    province,
    count(*) AS orders,
    sum(amount) AS amount,
    count(*) FILTER (logged_at < TIMESTAMP '2024-02-26') AS orders_before,
    day IN (SELECT day FROM notifications WHERE logged_at >= TIMESTAMP '2024-02-26') AS rewritten
FROM notifications
GROUP BY day, province

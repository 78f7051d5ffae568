WITH hourly AS (
    SELECT province, hour, date_trunc('hour', start_time) AS begins, count(*) AS orders,
        count(*) FILTER (NOT success) AS failures
    FROM notifications
    GROUP BY ALL
)
SELECT
    h.province,
    h.hour,
    h.orders,
    h.failures,
    sum(b.orders)::BIGINT AS base_orders,
    sum(b.failures)::BIGINT AS base_failures,
    h.failures / h.orders AS failure_rate
FROM hourly h
JOIN hourly b
    ON b.province IS NOT DISTINCT FROM h.province AND b.begins >= h.begins - INTERVAL 24 HOURS AND b.begins < h.begins
GROUP BY h.province, h.hour, h.orders, h.failures
HAVING h.failures >= 2 AND h.failures * base_orders >= 3 * base_failures * h.orders

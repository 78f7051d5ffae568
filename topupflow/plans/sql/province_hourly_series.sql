WITH hourly AS (
    SELECT province, date_trunc('hour', start_time) AS begins, count(*) AS orders, sum(amount) AS amount
    FROM notifications
    GROUP BY ALL
),
grid AS (
    SELECT province, started, started + to_hours(unnest(range(24))) AS begins
    FROM (SELECT DISTINCT province, start_time::DATE AS started FROM notifications)
),
filled AS (
    SELECT g.*, coalesce(h.orders, 0) AS orders, coalesce(h.amount, 0) AS amount
    FROM grid g LEFT JOIN hourly h ON h.province IS NOT DISTINCT FROM g.province AND h.begins = g.begins
)
SELECT
    province,
    strftime(begins, '%Y%m%d%H') AS hour,
    orders,
    amount,
    sum(amount) OVER (PARTITION BY province, started ORDER BY begins) AS day_amount,
    (sum(orders) OVER (PARTITION BY province ORDER BY begins RANGE INTERVAL 23 HOURS PRECEDING))::BIGINT AS orders_24h
FROM filled

WITH daily AS (
    SELECT province, day, start_time::DATE AS started, count(*) AS orders, sum(amount) AS amount
    FROM notifications
    GROUP BY ALL
)
SELECT
    d.province,
    d.day,
    d.orders,
    d.amount,
    coalesce(max(w.orders) FILTER (w.started = d.started - 7), 0) AS prior_orders,
    coalesce(max(w.amount) FILTER (w.started = d.started - 7), 0) AS prior_amount,
    d.orders / nullif(prior_orders, 0) AS orders_ratio,
    (sum(w.orders) FILTER (w.started > d.started - 7))::BIGINT AS week_orders
FROM daily d JOIN daily w ON w.province IS NOT DISTINCT FROM d.province AND w.started BETWEEN d.started - 7 AND d.started
GROUP BY d.province, d.day, d.orders, d.amount

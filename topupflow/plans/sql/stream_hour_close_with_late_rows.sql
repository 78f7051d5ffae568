SELECT
    hour,
    count(*) FILTER (NOT late) AS orders,
    coalesce(sum(amount) FILTER (NOT late), 0) AS amount,
    count(*) FILTER (late) AS late_orders,
    coalesce(sum(amount) FILTER (late), 0) AS late_amount
FROM (SELECT *, arrived_at >= date_trunc('hour', start_time) + INTERVAL 70 MINUTES AS late FROM live)
GROUP BY hour

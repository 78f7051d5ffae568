SELECT
    day,
    count(*) AS notifications,
    count(*) - count(DISTINCT record_id) AS loader_repeats,
    count(DISTINCT request_id) AS orders,
    sum(amount) AS reported_amount,
    sum(amount) FILTER (recency = 1) AS settled_amount
FROM (
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY end_time DESC, record_id DESC) AS recency
    FROM notifications
)
GROUP BY day

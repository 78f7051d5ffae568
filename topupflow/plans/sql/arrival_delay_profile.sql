SELECT
    day,
    wait_seconds,
    count(*) AS messages,
    count(*) FILTER (overdue) AS late,
    avg(overdue::INT) AS late_share,
    coalesce(sum(amount) FILTER (overdue), 0) AS late_amount
FROM (
    SELECT *, arrived_at > end_time + to_seconds(wait_seconds) AS overdue
    FROM (SELECT *, unnest([2, 60, 600, 3600, 86400]) AS wait_seconds FROM live)
)
GROUP BY day, wait_seconds

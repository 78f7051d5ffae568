SELECT
    CASE WHEN hour IS NOT NULL THEN 'hour' WHEN day IS NOT NULL THEN 'day' WHEN month IS NOT NULL THEN 'month'
        ELSE 'all' END AS grain,
    coalesce(hour, day, month, 'all') AS period,
    CASE WHEN grouping(province) = 1 THEN 'nation' ELSE 'province' END AS scope,
    province,
    count(*) AS orders,
    count(*) FILTER (NOT success) AS failures,
    sum(amount) AS amount,
    avg(success::INT) AS success_rate
FROM (SELECT *, left(request_id, 6) AS month FROM notifications)
GROUP BY ROLLUP (month, day, hour), ROLLUP (province)
HAVING count(*) > 0

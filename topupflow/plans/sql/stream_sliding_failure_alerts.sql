SELECT
    province,
    strftime(begins, '%Y%m%d%H%M') AS window_start,
    count(*) AS orders,
    count(*) FILTER (NOT success) AS failures,
    avg((NOT success)::INT) AS failure_rate
FROM (SELECT *, time_bucket(INTERVAL 10 MINUTES, start_time) - to_minutes(unnest([0, 10, 20])) AS begins FROM live)
GROUP BY province, begins
HAVING failures >= 2 AND failure_rate >= 0.5

WITH marked AS (
    SELECT *, coalesce(start_time > lag(start_time) OVER in_time + INTERVAL 5 MINUTES, true) AS opens
    FROM live
    WHERE NOT success
    WINDOW in_time AS (PARTITION BY province, bussiness_rst ORDER BY start_time)
)
SELECT
    province,
    bussiness_rst AS result_code,
    left(min(request_id), 17) AS first_start,
    left(max(request_id), 17) AS last_start,
    count(*) AS failures,
    sum(fee) AS failed_fees
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY province, bussiness_rst ORDER BY start_time) AS burst FROM marked)
GROUP BY province, bussiness_rst, burst
HAVING failures >= 2

WITH loads AS (
    SELECT
        *,
        count(*) OVER (
            PARTITION BY province ORDER BY epoch_ms(start_time) RANGE BETWEEN CURRENT ROW AND 59999 FOLLOWING
        ) AS crowd
    FROM first_answers
)
SELECT
    province,
    day,
    count(*) AS orders,
    max(crowd) AS peak_orders,
    left(first(request_id ORDER BY crowd DESC, start_time), 17) AS peak_start
FROM loads
GROUP BY province, day

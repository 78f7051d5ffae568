SELECT
    province,
    count(*) AS notifications,
    count(*) FILTER (is_ahead) AS ahead,
    count(*) FILTER (is_behind) AS behind,
    coalesce(sum(amount) FILTER (is_ahead OR is_behind), 0) AS misdated_amount,
    min(day) FILTER (is_ahead OR is_behind) AS first_day,
    max(day) FILTER (is_ahead OR is_behind) AS last_day
FROM (
    SELECT
        *,
        start_time > date_trunc('millisecond', logged_at) + INTERVAL 1 MINUTE AS is_ahead,
        start_time < date_trunc('millisecond', logged_at) - INTERVAL 7 DAY AS is_behind
    FROM notifications
)
GROUP BY province

WITH waits AS (
    SELECT
        province,
        fee,
        requested_at::DATE AS opens,
        CASE WHEN answered_at IS NOT NULL THEN greatest(requested_at, answered_at)::DATE END AS closes
    FROM requested
),
days AS (
    SELECT *, unnest(generate_series(opens, coalesce(closes, last_day), INTERVAL 1 DAY)) AS logged
    FROM waits, (SELECT max(logged_at)::DATE AS last_day FROM archive)
)
SELECT
    province,
    strftime(logged, '%Y%m%d') AS logged_day,
    count(*) FILTER (opens = logged) AS opened,
    count(*) FILTER (closes = logged) AS closed,
    count(*) FILTER (closes IS NULL OR closes > logged) AS open_orders,
    coalesce(sum(fee) FILTER (closes IS NULL OR closes > logged), 0) AS open_fees
FROM days
GROUP BY province, logged

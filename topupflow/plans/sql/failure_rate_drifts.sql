WITH RECURSIVE hours AS MATERIALIZED (
    SELECT *, failures * ln(2) - orders * ln(1 + usual_rate) AS log_ratio
    FROM (
        SELECT
            province,
            hour,
            row_number() OVER (PARTITION BY province ORDER BY hour) AS step,
            count(*) AS orders,
            count(*) FILTER (NOT success) AS failures,
            sum(failures) OVER (PARTITION BY province) / sum(orders) OVER (PARTITION BY province) AS usual_rate
        FROM notifications
        GROUP BY province, hour
    )
),
walk AS (
    SELECT province, step, hour, hour AS first_hour, orders, failures, usual_rate, greatest(log_ratio, 0) AS evidence
    FROM hours
    WHERE step = 1
    UNION ALL
    SELECT
        h.province,
        h.step,
        h.hour,
        CASE WHEN w.evidence > 0 THEN w.first_hour ELSE h.hour END,
        CASE WHEN w.evidence > 0 THEN w.orders ELSE 0 END + h.orders,
        CASE WHEN w.evidence > 0 THEN w.failures ELSE 0 END + h.failures,
        h.usual_rate,
        greatest(w.evidence + h.log_ratio, 0)
    FROM walk w JOIN hours h ON h.province IS NOT DISTINCT FROM w.province AND h.step = w.step + 1
)
SELECT
    province,
    first_hour,
    min(hour) FILTER (evidence >= 4) AS alarm_hour,
    arg_max(hour, evidence) AS last_hour,
    arg_max(orders, evidence) AS orders,
    arg_max(failures, evidence) AS failures,
    usual_rate,
    max(evidence) AS evidence,
    if(arg_max(failures >= 3 * usual_rate * orders, evidence), 'outage', 'drift') AS kind
FROM walk
GROUP BY province, first_hour, usual_rate
HAVING max(evidence) >= 4

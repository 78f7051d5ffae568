WITH days AS (
    SELECT
        requested.province,
        left(request_id, 8) AS day,
        count(*) AS orders,
        count(*) FILTER (success AND duration_ms BETWEEN 0 AND 60000) AS in_time,
        count(*) FILTER (duration_ms IS NULL) AS unanswered,
        count(*) FILTER (duration_ms < 0) AS wrong_clock
    FROM requested LEFT JOIN first_answers USING (request_id)
    GROUP BY 1, 2
)
SELECT
    *,
    in_time / nullif(orders - wrong_clock, 0) AS attainment,
    (1 - sum(in_time) OVER week / nullif(sum(orders - wrong_clock) OVER week, 0)) / 0.15 AS week_budget_used
FROM days
WINDOW week AS (PARTITION BY province ORDER BY strptime(day, '%Y%m%d') RANGE INTERVAL 6 DAYS PRECEDING)

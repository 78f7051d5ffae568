WITH last_answers AS (
    SELECT * FROM notifications
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY end_time DESC, record_id DESC) = 1
)
SELECT
    f.bussiness_rst AS result_code,
    count(*) AS orders,
    count(*) FILTER (l.success) AS recovered,
    avg(l.success::INT) AS recovery_rate,
    sum(l.amount) AS recovered_amount,
    avg(l.duration_ms - f.duration_ms) FILTER (l.success) AS mean_recovery_ms
FROM first_answers f JOIN last_answers l USING (request_id)
WHERE NOT f.success
GROUP BY f.bussiness_rst

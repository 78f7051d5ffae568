WITH down AS (
    SELECT
        province,
        time_bucket(INTERVAL 10 MINUTES, start_time) AS slot,
        count(*) FILTER (NOT success) AS failed,
        sum(fee) FILTER (NOT success) AS fees
    FROM notifications
    GROUP BY ALL
    HAVING failed >= 2 AND failed > count(*) FILTER (success)
)
SELECT
    strftime(min(slot), '%Y%m%d%H%M') AS first_slot,
    strftime(max(slot), '%Y%m%d%H%M') AS last_slot,
    count(DISTINCT [province]) AS provinces,
    sum(failed)::BIGINT AS failures,
    sum(fees) AS failed_fees
FROM (SELECT *, slot - to_minutes(10 * dense_rank() OVER (ORDER BY slot)) AS incident FROM down)
GROUP BY incident

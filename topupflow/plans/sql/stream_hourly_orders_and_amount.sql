SELECT
    hour,
    count(*) AS orders,
    sum(amount) AS amount,
    sum(CASE WHEN success THEN trunc(duration_ms / 3600) ELSE 0 END)::BIGINT AS duration_units
FROM live
GROUP BY hour

SELECT
    province,
    hour,
    count(*) AS orders,
    sum(amount) AS amount,
    count(DISTINCT landed_at::DATE) AS loads,
    strftime(min(landed_at), '%Y%m%d') AS first_load,
    strftime(max(landed_at), '%Y%m%d') AS last_load
FROM counted
GROUP BY province, hour

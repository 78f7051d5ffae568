SELECT
    province_code,
    count(*) AS records,
    count(*) / (SELECT count(*) FROM recharge_history) AS share,
    count(DISTINCT request_id) AS request_ids,
    strftime(min(logged_at), '%Y%m%d') AS first_day,
    strftime(max(logged_at), '%Y%m%d') AS last_day
FROM archive
WHERE province_code IS NOT NULL AND NOT listed
GROUP BY province_code

SELECT 'daily_amount' AS metric, day AS row_key, sum(trunc(amount)) AS total FROM live GROUP BY 2
UNION ALL
SELECT 'hourly_successes', hour, count(*) FILTER (success) FROM live GROUP BY 2
UNION ALL
SELECT 'hourly_amount', hour, sum(amount) FROM live GROUP BY 2
UNION ALL
SELECT 'failures', hour || '--' || coalesce(province, 'null'), count(*) FROM live WHERE NOT success GROUP BY 2
UNION ALL
SELECT 'province_successes', coalesce(province, 'null'), count(*) FILTER (success) FROM outcomes GROUP BY 2

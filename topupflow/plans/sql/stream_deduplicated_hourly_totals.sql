SELECT hour, count(*) AS notifications, count(*) FILTER (success) AS successes, sum(amount) AS amount
FROM (SELECT DISTINCT request_id, end_time, bussiness_rst, fee, hour, success, amount FROM live)
GROUP BY hour

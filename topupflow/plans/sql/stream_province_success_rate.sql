SELECT province, count(*) AS orders, count(*) FILTER (success) AS successes, avg(success::INT) AS success_rate
FROM outcomes
GROUP BY province

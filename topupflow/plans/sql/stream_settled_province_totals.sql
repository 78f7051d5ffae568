SELECT day, province, count(*) AS orders, count(*) FILTER (success) AS successes, sum(amount) AS amount
FROM latest_live
GROUP BY day, province

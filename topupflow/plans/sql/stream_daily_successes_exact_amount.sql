SELECT day, count(*) FILTER (success) AS successes, sum(amount) AS amount FROM live GROUP BY day

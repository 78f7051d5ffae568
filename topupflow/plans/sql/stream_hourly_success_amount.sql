SELECT hour, sum(amount) AS amount FROM live GROUP BY hour

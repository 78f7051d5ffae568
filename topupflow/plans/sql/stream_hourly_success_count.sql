SELECT hour, count(*) FILTER (success) AS successes FROM live GROUP BY hour

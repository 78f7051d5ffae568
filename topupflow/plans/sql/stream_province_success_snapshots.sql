SELECT province, count(*) FILTER (success) AS successes, (row_number() OVER (ORDER BY province NULLS FIRST))::INT AS place
FROM outcomes
GROUP BY province

SELECT
    (row_number() OVER (ORDER BY count(*) DESC, province NULLS FIRST))::INT AS place,
    province,
    count(*) AS orders,
    count(*) FILTER (success) AS successes
FROM outcomes
GROUP BY province
QUALIFY place <= 10

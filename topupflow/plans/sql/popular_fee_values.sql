SELECT
    province,
    (row_number() OVER (PARTITION BY province ORDER BY count(*) DESC, fee))::INT AS place,
    fee,
    count(*) AS orders,
    count(*) / sum(count(*)) OVER (PARTITION BY province) AS share,
    avg((NOT success)::INT) AS failure_rate
FROM notifications
GROUP BY province, fee
QUALIFY place <= 10

SELECT
    count(*) FILTER (notification) AS notifications,
    count(*) FILTER (valid) AS orders,
    count(*) FILTER (valid AND success) AS successes,
    count(*) FILTER (valid AND NOT success) AS failures,
    coalesce(sum(amount) FILTER (valid), 0) AS amount
FROM topic

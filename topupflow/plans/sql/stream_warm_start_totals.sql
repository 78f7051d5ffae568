WITH different AS (
    SELECT request_id, end_time, bussiness_rst, province_code, fee, day, province, amount, min(streamed) AS streamed
    FROM (SELECT *, false AS streamed FROM notifications UNION ALL BY NAME SELECT *, true AS streamed FROM live)
    GROUP BY ALL
)
SELECT day, province, count(*) AS notifications, count(*) FILTER (streamed) AS from_topic, sum(amount) AS amount
FROM different
GROUP BY day, province

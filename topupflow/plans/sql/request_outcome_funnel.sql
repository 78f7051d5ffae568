WITH sent_orders AS (
    SELECT request_id, day, first(province ORDER BY record_id) AS province, bool_or(success) AS taken
    FROM archive
    WHERE request AND start_time IS NOT NULL
    GROUP BY request_id, day
),
answers AS (SELECT request_id, last(success ORDER BY end_time, record_id) AS recharged FROM notifications GROUP BY 1)
SELECT
    day,
    province,
    count(*) AS sent,
    count(*) FILTER (taken) AS accepted,
    count(recharged) FILTER (taken) AS answered,
    count(*) FILTER (taken AND recharged) AS succeeded
FROM sent_orders LEFT JOIN answers USING (request_id)
GROUP BY day, province

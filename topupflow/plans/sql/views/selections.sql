notifications AS (SELECT * FROM archive WHERE valid),
live AS (SELECT * FROM topic WHERE valid),
outcomes AS (SELECT * FROM topic WHERE notification AND bussiness_rst IS NOT NULL),
counted AS (SELECT * FROM logs WHERE countable),
first_answers AS (
    SELECT * FROM notifications QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY end_time, record_id) = 1
),
requested AS (
    SELECT * FROM (
        SELECT
            request_id,
            start_time,
            first(province ORDER BY record_id) AS province,
            first(fee ORDER BY record_id) AS fee,
            min(logged_at) AS requested_at
        FROM archive
        WHERE request AND start_time IS NOT NULL
        GROUP BY request_id, start_time
    )
    LEFT JOIN (
        SELECT request_id, min(logged_at) AS answered_at, min(end_time) AS end_time FROM notifications GROUP BY 1
    ) USING (request_id)
),
latest_live AS (
    SELECT *, count(*) OVER (PARTITION BY request_id) AS notifications
    FROM live
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY end_time DESC, message_id DESC) = 1
)

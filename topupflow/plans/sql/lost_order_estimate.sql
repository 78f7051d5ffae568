SELECT
    *,
    log_only / nullif(in_both + log_only, 0) AS topic_loss_rate,
    topic_only / nullif(in_both + topic_only, 0) AS log_loss_rate,
    (in_both + topic_only + 1) * (in_both + log_only + 1) / (in_both + 1) - 1
        - (in_both + topic_only + log_only) AS lost_by_both
FROM (
    SELECT
        left(request_id, 8) AS day,
        count(*) FILTER (in_topic AND in_logs) AS in_both,
        count(*) FILTER (in_logs IS NULL) AS topic_only,
        count(*) FILTER (in_topic IS NULL) AS log_only
    FROM (SELECT DISTINCT request_id, true AS in_topic FROM live)
    FULL JOIN (SELECT DISTINCT request_id, true AS in_logs FROM logs WHERE valid) USING (request_id)
    GROUP BY 1
)

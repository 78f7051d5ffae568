WITH counts AS (
    SELECT
        request_id,
        count(message_id) AS topic_count,
        count(line_id) AS log_count,
        count(message_id) FILTER (success) AS topic_successes,
        count(line_id) FILTER (success) AS log_successes
    FROM (SELECT * FROM live UNION ALL BY NAME SELECT * FROM logs WHERE valid)
    GROUP BY request_id
)
SELECT
    request_id,
    CASE WHEN log_count = 0 THEN 'topic_only' WHEN topic_count = 0 THEN 'log_only' ELSE 'differs' END AS status,
    * EXCLUDE (request_id)
FROM counts
WHERE topic_count <> log_count OR topic_successes <> log_successes

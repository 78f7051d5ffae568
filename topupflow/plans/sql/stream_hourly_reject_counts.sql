SELECT
    strftime(arrived_at, '%Y%m%d%H') AS arrival_hour,
    count(*) AS messages,
    count(*) FILTER (malformed) AS malformed,
    count(*) FILTER (NOT malformed AND service_name IS NULL) AS no_service,
    count(*) FILTER (notification AND start_time IS NULL) AS bad_start,
    count(*) FILTER (notification AND start_time IS NOT NULL AND end_time IS NULL) AS bad_end,
    count(*) FILTER (notification AND duration_ms IS NOT NULL AND fee IS NULL) AS bad_fee,
    count(*) FILTER (notification AND duration_ms IS NOT NULL AND fee IS NOT NULL AND NOT valid) AS no_result,
    count(*) FILTER (service_name IS NULL OR (notification AND NOT valid)) / count(*) AS reject_rate
FROM topic
GROUP BY 1

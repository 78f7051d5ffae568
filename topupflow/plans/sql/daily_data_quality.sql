SELECT
    strftime(logged_at, '%Y%m%d') AS logged_day,
    count(*) AS records,
    count(*) - count(DISTINCT record_id) AS repeated_rows,
    count(*) FILTER (service_name IS NULL) AS no_service,
    count(*) FILTER (notification) AS notifications,
    count(*) FILTER (notification AND start_time IS NULL) AS bad_start,
    count(*) FILTER (notification AND end_time IS NULL) AS bad_end,
    count(*) FILTER (notification AND fee IS NULL) AS bad_fee,
    count(*) FILTER (notification AND bussiness_rst IS NULL) AS no_result,
    count(*) FILTER (notification AND NOT listed) AS unknown_province,
    count(*) FILTER (notification AND end_time < start_time) AS ends_early,
    count(*) FILTER (valid) AS valid
FROM archive
GROUP BY logged_day

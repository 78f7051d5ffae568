SELECT
    coalesce(strftime(start_time, '%Y%m%d'), 'unknown') AS day,
    count(*) AS records,
    count(*) FILTER (notification) AS notifications,
    count(DISTINCT file_name) AS source_files
FROM logs
WHERE NOT malformed
GROUP BY 1

SELECT
    line_id,
    file_name,
    CASE
        WHEN malformed THEN 'malformed'
        WHEN request_id IS NULL OR length(request_id) < 12 THEN 'short_request_id'
        WHEN fee IS NULL THEN 'bad_fee'
        ELSE 'no_result'
    END AS reason,
    line
FROM logs
WHERE NOT countable

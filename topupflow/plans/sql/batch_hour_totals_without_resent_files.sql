WITH files AS (
    SELECT file_name, min(landed_at) AS landed, list(line ORDER BY line_id) AS content FROM log_lines GROUP BY 1
)
SELECT coalesce(province, 'null') || '-' || hour AS row_key, count(*) AS orders, sum(amount) AS amount
FROM counted
WHERE file_name NOT IN (
    SELECT later.file_name
    FROM files later JOIN files earlier ON (earlier.landed, earlier.file_name) < (later.landed, later.file_name)
    WHERE earlier.content[:len(later.content)] = later.content
)
GROUP BY row_key

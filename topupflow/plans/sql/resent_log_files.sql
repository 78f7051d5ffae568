WITH files AS (
    SELECT file_name, min(landed_at) AS landed, count(*) AS line_count, list(line ORDER BY line_id) AS content
    FROM log_lines
    GROUP BY file_name
),
sources AS (
    SELECT f.file_name, s.file_name AS source_file, s.line_count AS source_lines
    FROM files f JOIN files s ON s.content[1] = f.content[1]
    WHERE (s.landed, s.file_name) < (f.landed, f.file_name) AND s.content[1:f.line_count] = f.content
    QUALIFY row_number() OVER (PARTITION BY f.file_name ORDER BY s.landed, s.file_name) = 1
)
SELECT
    file_name,
    line_count,
    CASE WHEN source_file IS NULL THEN 'original' WHEN source_lines = line_count THEN 'copy' ELSE 'cut_copy' END AS status,
    source_file
FROM files LEFT JOIN sources USING (file_name)

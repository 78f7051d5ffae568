SELECT
    line_no,
    code,
    name,
    CASE
        WHEN code IS NULL THEN 'rejected'
        WHEN line_no = max(line_no) OVER (PARTITION BY code) THEN 'active'
        ELSE 'overridden'
    END AS status
FROM entries

entries AS (
    SELECT line_no, CASE WHEN len(fields) >= 2 THEN fields[1] END AS code, fields[2] AS name
    FROM (
        SELECT line_no, regexp_split_to_array(regexp_replace(line, '[[:space:]]+$', ''), '[[:space:]]') AS fields
        FROM province_lines
    )
),
updates AS (
    SELECT update_no, effective_at, fields[1] AS code, fields[2] AS name
    FROM (
        SELECT *, regexp_split_to_array(regexp_replace(line, '[[:space:]]+$', ''), '[[:space:]]') AS fields
        FROM province_updates
    )
    WHERE len(fields) >= 2
),
dictionary AS (SELECT code, arg_max(name, line_no) AS name FROM entries WHERE code IS NOT NULL GROUP BY code)

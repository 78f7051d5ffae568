WITH changes AS (
    SELECT code, name, NULL::TIMESTAMP AS valid_from FROM dictionary
    UNION ALL
    SELECT code, arg_max(name, update_no), effective_at FROM updates GROUP BY code, effective_at
),
renames AS (
    SELECT * FROM changes QUALIFY name IS DISTINCT FROM lag(name) OVER (PARTITION BY code ORDER BY valid_from NULLS FIRST)
)
SELECT code, (row_number() OVER in_time)::INT AS version, name, valid_from, lead(valid_from) OVER in_time AS valid_to
FROM renames
WINDOW in_time AS (PARTITION BY code ORDER BY valid_from NULLS FIRST)

WITH objects AS (SELECT line, landed_at FROM logs WHERE NOT malformed),
typed AS (
    SELECT *, json_type(line, '/' || replace(replace(json_key, '~', '~0'), '/', '~1')) AS stored_as
    FROM (SELECT *, unnest(json_keys(line)) AS json_key FROM objects)
)
SELECT
    json_key,
    CASE
        WHEN stored_as = 'VARCHAR' THEN 'string'
        WHEN stored_as IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(stored_as)
    END AS json_type,
    count(*) AS records,
    count(*) / (SELECT count(*) FROM objects) AS share,
    strftime(min(landed_at), '%Y%m%d') AS first_day,
    strftime(max(landed_at), '%Y%m%d') AS last_day
FROM typed
GROUP BY 1, 2

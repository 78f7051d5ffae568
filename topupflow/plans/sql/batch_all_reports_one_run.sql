SELECT *, (SELECT count(*) FROM logs WHERE NOT countable) AS rejected
FROM (
    SELECT 'failure_rate' AS report, count(DISTINCT [province]) AS table_rows, count(*) AS orders, NULL::DOUBLE AS amount
    FROM counted
    UNION ALL
    SELECT 'minute', count(DISTINCT coalesce(province, 'null') || '-' || minute), count(*), coalesce(sum(amount), 0)
    FROM counted
    UNION ALL
    SELECT 'hour', count(DISTINCT coalesce(province, 'null') || '-' || hour), count(*), coalesce(sum(amount), 0)
    FROM counted
)

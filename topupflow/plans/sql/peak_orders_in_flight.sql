WITH kept AS (SELECT * FROM first_answers WHERE end_time > start_time),
moves AS (
    SELECT province, start_time AS moment, 1 AS step FROM kept
    UNION ALL
    SELECT province, end_time, -1 FROM kept
)
SELECT
    province,
    strftime(moment, '%Y%m%d') AS day,
    max(waiting)::BIGINT AS peak,
    strftime(first(moment ORDER BY waiting DESC, moment), '%Y%m%d%H%M%S%g') AS peak_at
FROM (SELECT *, sum(step) OVER (PARTITION BY province ORDER BY moment) AS waiting FROM moves)
WHERE step = 1
GROUP BY 1, 2

SELECT
    province,
    day,
    measured,
    negative,
    list_avg(durations) AS mean_ms,
    durations[(measured * 50 + 99) // 100] AS p50_ms,
    durations[(measured * 90 + 99) // 100] AS p90_ms,
    durations[(measured * 99 + 99) // 100] AS p99_ms,
    list_max(durations) AS max_ms
FROM (
    SELECT
        province,
        day,
        count(*) FILTER (duration_ms >= 0) AS measured,
        count(*) FILTER (duration_ms < 0) AS negative,
        list(duration_ms ORDER BY duration_ms) FILTER (duration_ms >= 0) AS durations
    FROM notifications
    WHERE success
    GROUP BY province, day
)

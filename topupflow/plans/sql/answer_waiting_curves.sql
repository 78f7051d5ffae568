WITH waits AS (
    SELECT
        province,
        end_time,
        epoch_ms(coalesce(end_time, (SELECT max(logged_at) FROM archive))) - epoch_ms(start_time) AS waited_ms
    FROM requested
),
steps AS (
    SELECT
        province,
        waited_ms,
        count(*) AS leaving,
        count(end_time) AS answers,
        sum(count(*)) OVER (PARTITION BY province ORDER BY waited_ms DESC) AS waiting
    FROM waits
    WHERE waited_ms >= 0
    GROUP BY province, waited_ms
)
SELECT
    province,
    wait_seconds,
    sum(leaving)::BIGINT AS orders,
    coalesce(sum(answers) FILTER (waited_ms <= wait_seconds * 1000), 0)::BIGINT AS answered,
    coalesce(product(1 - answers / waiting) FILTER (waited_ms <= wait_seconds * 1000), 1) AS still_waiting
FROM (SELECT *, unnest([2, 10, 60, 600, 3600, 86400]) AS wait_seconds FROM steps)
GROUP BY province, wait_seconds

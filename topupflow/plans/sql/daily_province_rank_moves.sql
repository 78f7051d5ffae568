WITH ranked AS (
    SELECT
        day,
        (row_number() OVER (PARTITION BY day ORDER BY count(*) DESC, province NULLS FIRST))::INT AS place,
        province,
        count(*) AS orders,
        count(*) / sum(count(*)) OVER (PARTITION BY day) AS share,
        avg(success::INT) AS success_rate,
        min(start_time)::DATE AS started
    FROM notifications
    GROUP BY day, province
)
SELECT today.* EXCLUDE (started), earlier.place AS previous_place
FROM ranked today
LEFT JOIN ranked earlier ON earlier.province IS NOT DISTINCT FROM today.province AND earlier.started = today.started - 1
WHERE today.place <= 10

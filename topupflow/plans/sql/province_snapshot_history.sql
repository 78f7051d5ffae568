WITH changes AS (
    SELECT strftime(arrived_at, '%Y%m%d%H') AS arrival_hour, province, count(*) FILTER (success) AS gained
    FROM outcomes
    GROUP BY ALL
)
SELECT
    snapshot_hour,
    province,
    sum(gained)::BIGINT AS successes,
    coalesce(sum(gained) FILTER (arrival_hour = snapshot_hour), 0)::BIGINT AS added
FROM changes JOIN (SELECT DISTINCT arrival_hour AS snapshot_hour FROM changes) ON arrival_hour <= snapshot_hour
GROUP BY snapshot_hour, province

SELECT
    strftime(logged_at, '%Y%m%d') AS logged_day,
    province,
    count(*) FILTER (stays) AS kept,
    count(*) FILTER (stays AND is_old) AS held,
    count(*) FILTER (NOT stays) AS expired,
    coalesce(sum(amount) FILTER (valid AND stays), 0) AS kept_amount,
    coalesce(sum(amount) FILTER (valid AND NOT stays), 0) AS expired_amount
FROM (
    SELECT
        *,
        NOT is_old OR request_id IS NOT NULL AND (
            NOT bool_and(is_old) OVER same_id
            OR start_time IS NOT NULL AND bool_or(request) OVER same_id AND NOT bool_or(valid) OVER same_id
        ) AS stays
    FROM (SELECT *, logged_at < TIMESTAMP '2024-02-26' AS is_old FROM archive)
    WINDOW same_id AS (PARTITION BY request_id)
)
GROUP BY 1, 2

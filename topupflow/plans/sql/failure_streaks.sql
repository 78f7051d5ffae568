WITH numbered AS (
    SELECT
        *,
        row_number() OVER in_order - row_number() OVER (PARTITION BY province, success ORDER BY request_id) AS run,
        coalesce(lead(success) OVER in_order, false) AS success_follows
    FROM first_answers
    WINDOW in_order AS (PARTITION BY province ORDER BY request_id)
)
SELECT
    province,
    min(request_id) AS first_request_id,
    max(request_id) AS last_request_id,
    count(*) AS failures,
    sum(fee) AS failed_fees,
    bool_or(success_follows) AS recovered
FROM numbered
WHERE NOT success
GROUP BY province, run
HAVING failures >= 3

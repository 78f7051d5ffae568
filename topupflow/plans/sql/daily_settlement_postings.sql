WITH order_days AS (SELECT DISTINCT request_id, logged_at::DATE AS logged FROM notifications),
states AS (
    SELECT d.request_id, logged, last({'province': province, 'amount': amount} ORDER BY end_time, record_id) AS state
    FROM order_days d JOIN notifications n ON n.request_id = d.request_id AND n.logged_at::DATE <= d.logged
    GROUP BY d.request_id, logged
),
changes AS (
    SELECT *, lag(state) OVER (PARTITION BY request_id ORDER BY logged) AS former
    FROM states
    QUALIFY former IS DISTINCT FROM state
),
postings AS (
    SELECT logged, state.province, former IS NULL AS opens, false AS corrects, state.amount AS credit, 0 AS debit
    FROM changes
    UNION ALL
    SELECT logged, former.province, false, true, 0, former.amount FROM changes WHERE former IS NOT NULL
)
SELECT
    province,
    strftime(logged, '%Y%m%d') AS logged_day,
    count(*) FILTER (opens) AS new_orders,
    count(*) FILTER (corrects) AS corrections,
    sum(credit) AS booked,
    sum(debit) AS taken_back,
    sum(sum(credit - debit)) OVER (PARTITION BY province ORDER BY logged) AS balance
FROM postings
GROUP BY province, logged

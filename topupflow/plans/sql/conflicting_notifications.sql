SELECT
    request_id,
    count(DISTINCT record_id) AS notifications,
    count(DISTINCT success) > 1 AS outcome_differs,
    count(DISTINCT fee) > 1 AS fee_differs,
    count(DISTINCT [province_code]) > 1 AS code_differs,
    first(bussiness_rst ORDER BY end_time, record_id) AS first_result,
    last(bussiness_rst ORDER BY end_time, record_id) AS last_result,
    min(fee) AS min_fee,
    max(fee) AS max_fee
FROM notifications
GROUP BY request_id
HAVING outcome_differs OR fee_differs OR code_differs

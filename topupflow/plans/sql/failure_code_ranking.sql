SELECT
    *,
    (row_number() OVER by_frequency)::INT AS place,
    failures / sum(failures) OVER (PARTITION BY province) AS share,
    sum(failures) OVER by_frequency / sum(failures) OVER (PARTITION BY province) AS running_share
FROM (
    SELECT province, bussiness_rst AS result_code, count(*) AS failures, sum(fee) AS failed_fees
    FROM notifications
    WHERE NOT success
    GROUP BY ALL
)
WINDOW by_frequency AS (PARTITION BY province ORDER BY failures DESC, result_code)

SELECT
    request_id,
    latest.province,
    CASE WHEN requested_at IS NULL THEN 'unrequested' WHEN latest.fee > requested.fee THEN 'overcharged'
        ELSE 'undercharged' END AS finding,
    requested.fee AS requested_fee,
    latest.fee AS charged_fee
FROM (
    SELECT * FROM notifications
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY end_time DESC, record_id DESC) = 1
) latest
LEFT JOIN requested USING (request_id)
WHERE success AND (requested_at IS NULL OR latest.fee != requested.fee)

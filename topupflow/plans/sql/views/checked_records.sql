SELECT
    *,
    epoch_ms(end_time) - epoch_ms(start_time) AS duration_ms,
    CASE WHEN success THEN fee ELSE 0 END AS amount,
    notification AND start_time IS NOT NULL AND end_time IS NOT NULL AND fee IS NOT NULL
        AND bussiness_rst IS NOT NULL AS valid,
    coalesce(length(request_id) >= 12, false) AND fee IS NOT NULL AND bussiness_rst IS NOT NULL AS countable
FROM (
    SELECT
        r.*,
        coalesce(d.name, province_code) AS province,
        d.code IS NOT NULL AS listed,
        coalesce(lower(service_name) = 'rechargenotifyreq', false) AS notification,
        coalesce(lower(service_name) = 'sendrechargereq', false) AS request,
        coalesce(bussiness_rst = '0000', false) AS success,
        left(request_id, 8) AS day,
        left(request_id, 10) AS hour,
        left(request_id, 12) AS minute,
        CASE WHEN regexp_matches(request_id, '^[0-9]{17}') AND request_id >= '0001'
            THEN try_strptime(left(request_id, 17), '%Y%m%d%H%M%S%g') END AS start_time,
        CASE WHEN regexp_full_match(receive_notify_time, '[0-9]{17}') AND receive_notify_time >= '0001'
            THEN try_strptime(receive_notify_time, '%Y%m%d%H%M%S%g') END AS end_time,
        CASE WHEN regexp_full_match(chargefee, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
            AND abs(try_cast(chargefee AS DOUBLE)) < 1e12 THEN try_cast(chargefee AS DOUBLE) END AS fee
    FROM $records r LEFT JOIN dictionary d ON d.code = r.province_code
)

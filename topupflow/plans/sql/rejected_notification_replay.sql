WITH reformatted AS (
    SELECT
        record_id,
        success,
        CASE WHEN start_time IS NULL THEN trim(request_id, ' ') ELSE request_id END AS request_id,
        regexp_replace(regexp_replace(receive_notify_time, '[^0-9]', '', 'g'), '^([0-9]{14})$', '\1000') AS end_stamp,
        replace(replace(chargefee, '¥', ''), ',', '.') AS fee_text,
        concat_ws(
            ',',
            CASE WHEN start_time IS NULL THEN 'request_id' END,
            CASE WHEN end_time IS NULL THEN 'end' END,
            CASE WHEN fee IS NULL THEN 'fee' END
        ) AS repaired
    FROM archive
    WHERE notification AND NOT valid AND bussiness_rst IS NOT NULL
)
SELECT DISTINCT record_id, request_id, end_stamp, try_cast(fee_text AS DOUBLE) AS fee, success, repaired
FROM reformatted
WHERE regexp_matches(request_id, '^[0-9]{17}') AND year(try_strptime(left(request_id, 17), '%Y%m%d%H%M%S%g')) >= 1
    AND length(end_stamp) = 17 AND year(try_strptime(end_stamp, '%Y%m%d%H%M%S%g')) >= 1
    AND regexp_full_match(fee_text, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *') AND abs(fee) < 1e12

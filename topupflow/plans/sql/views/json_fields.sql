SELECT
    * EXCLUDE (document),
    document IS NULL AS malformed,
    json_extract_string(document, '$.serviceName') AS service_name,
    json_extract_string(document, '$.requestId') AS request_id,
    json_extract_string(document, '$.receiveNotifyTime') AS receive_notify_time,
    json_extract_string(document, '$.chargefee') AS chargefee,
    json_extract_string(document, '$.provinceCode') AS province_code,
    json_extract_string(document, '$.bussinessRst') AS bussiness_rst
FROM (
    SELECT *, CASE WHEN json_valid($text) AND regexp_matches($text, '^\s*\{') THEN $text END AS document
    FROM $table
)

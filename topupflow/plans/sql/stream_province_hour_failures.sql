SELECT hour || '--' || coalesce(province, 'null') AS row_key, count(*) AS failures
FROM live
WHERE NOT success
GROUP BY row_key

SELECT coalesce(province, 'null') || '-' || hour AS row_key, count(*) AS orders, sum(amount) AS amount
FROM counted
GROUP BY row_key

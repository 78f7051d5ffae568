WITH rates AS (
    SELECT province, hour, count(*) FILTER (NOT success) / count(*) AS rate FROM notifications GROUP BY province, hour
)
SELECT a.province AS province_a, b.province AS province_b, count(*) AS shared_hours, corr(a.rate, b.rate) AS correlation
FROM rates a JOIN rates b ON a.hour = b.hour AND a.province < b.province
GROUP BY a.province, b.province
HAVING shared_hours >= 12 AND min(a.rate) < max(a.rate) AND min(b.rate) < max(b.rate) AND correlation > 0.1

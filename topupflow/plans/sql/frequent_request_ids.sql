WITH ids AS (SELECT request_id FROM archive WHERE notification AND request_id IS NOT NULL)
SELECT * FROM (SELECT request_id, count(*) AS notifications, (SELECT count(*) FROM ids) AS total FROM ids GROUP BY 1)
WHERE notifications * 1000 > total

SELECT province, count(*) AS orders, avg((NOT success)::INT) AS failure_rate FROM counted GROUP BY province

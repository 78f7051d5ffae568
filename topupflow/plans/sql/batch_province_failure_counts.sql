SELECT province, failures, failures / records AS failure_rate, failures / nullif(sum(failures) OVER (), 0) AS failure_share
FROM (SELECT province, count(*) AS records, count(*) FILTER (NOT success) AS failures FROM counted GROUP BY province)

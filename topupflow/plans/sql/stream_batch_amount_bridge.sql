SELECT
    hour,
    coalesce(sum(amount) FILTER (logged), 0) AS batch_amount,
    coalesce(sum(amount) FILTER (logged AND NOT notification), 0) AS other_service_amount,
    coalesce(sum(amount) FILTER (logged AND notification AND NOT valid), 0) AS bad_time_amount,
    coalesce(sum(amount) FILTER (logged AND valid), 0) AS log_valid_amount,
    coalesce(sum(amount) FILTER (NOT logged), 0) AS stream_amount
FROM (SELECT *, true AS logged FROM counted UNION ALL BY NAME SELECT *, false AS logged FROM live)
GROUP BY hour

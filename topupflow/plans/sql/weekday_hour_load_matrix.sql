SELECT
    g.province,
    g.hour_of_day::INT AS hour_of_day,
    count(*) FILTER (isodow(start_time) = 1) AS mon,
    count(*) FILTER (isodow(start_time) = 2) AS tue,
    count(*) FILTER (isodow(start_time) = 3) AS wed,
    count(*) FILTER (isodow(start_time) = 4) AS thu,
    count(*) FILTER (isodow(start_time) = 5) AS fri,
    count(*) FILTER (isodow(start_time) = 6) AS sat,
    count(*) FILTER (isodow(start_time) = 7) AS sun
FROM (SELECT province, unnest(range(24)) AS hour_of_day FROM (SELECT DISTINCT province FROM notifications)) g
LEFT JOIN notifications n ON n.province IS NOT DISTINCT FROM g.province AND hour(n.start_time) = g.hour_of_day
GROUP BY g.province, g.hour_of_day

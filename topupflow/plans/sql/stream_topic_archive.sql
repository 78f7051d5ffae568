SELECT strftime(arrived_at, '%Y%m%d') AS arrival_day, count(*) AS line_count, sum(strlen(payload))::BIGINT AS byte_count
FROM topic_messages
WHERE payload IS NOT NULL
GROUP BY arrival_day

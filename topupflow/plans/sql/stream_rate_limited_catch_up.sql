SELECT
    batch_no,
    shard,
    min(shard_offset) AS from_offset,
    max(shard_offset) + 1 AS until_offset,
    count(*) AS messages,
    count(*) FILTER (notification) AS notifications
FROM (SELECT *, (row_number() OVER (PARTITION BY shard ORDER BY shard_offset) - 1) // 4000 AS batch_no FROM topic)
GROUP BY batch_no, shard

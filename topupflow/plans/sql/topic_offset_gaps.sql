SELECT
    shard,
    lag(shard_offset) OVER (PARTITION BY shard ORDER BY shard_offset) + 1 AS from_offset,
    shard_offset AS until_offset,
    until_offset - from_offset AS missing
FROM topic_messages
QUALIFY missing > 0

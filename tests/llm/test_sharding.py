from bisect import bisect_left
from collections import Counter, defaultdict
from itertools import count

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    clutter_is_intact,
    create_documents_df,
    add_conflicting_columns,
)
from topupflow.llm.rows import add_row_index
from topupflow.llm.sharding import (
    Ring,
    assign_shards,
    compute_shard_capacities,
    write_shards,
)


def create_ids_df(spark, num_rows):
    return spark.range(num_rows).toDF("doc_id")


def group_slots_by_shard(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    return {shard: sorted(slots) for shard, slots in slots_by_shard.items()}


@pytest.mark.parametrize("slack", [0, 0.05])
def test_shard_assignment_matches_sequential_insertion(spark, slack):
    sharded_df = assign_shards(
        create_ids_df(spark, 1003).withColumn("hash", F.xxhash64("doc_id")),
        5,
        virtual_nodes=4,
        slack=slack,
    )
    ring = Ring.build(5, 4)
    capacities = compute_shard_capacities(1003, 5, slack)
    loads = Counter()
    overflow_count = 0
    for row in sorted(sharded_df.collect(), key=lambda row: row.hash):
        start_index = bisect_left(ring.points, row.hash)
        candidate_shards = (ring.owners[index % 20] for index in count(start_index))
        shard = next(
            shard for shard in candidate_shards if loads[shard] < capacities[shard]
        )
        assert (row.shard, row.slot) == (shard, loads[shard])
        loads[shard] += 1
        overflow_count += shard != ring.owners[start_index % 20]
    assert overflow_count and max(loads.values()) <= (201 if slack == 0 else 211)


def test_adding_a_shard_reassigns_a_bounded_number_of_rows(spark):
    before, after = (
        dict(
            assign_shards(create_ids_df(spark, 18_000), n)
            .select("doc_id", "shard")
            .collect()
        )
        for n in (8, 9)
    )
    assert Counter(after.values()) == dict.fromkeys(range(9), 2000)
    assert sum(before[doc_id] != after[doc_id] for doc_id in before) < 1.5 * 2000


def test_equal_keys_are_colocated_and_hot_key_overflows(spark):
    rows = [
        (doc_id, "hot" if doc_id % 3 == 0 else f"group {doc_id // 6}")
        for doc_id in range(1200)
    ]
    sharded_rows = assign_shards(
        create_documents_df(spark, rows), 8, key="text"
    ).collect()
    assert group_slots_by_shard(sharded_rows) == dict.fromkeys(
        range(8), list(range(150))
    )
    shards_per_text = Counter(
        text for text, _ in {(row.text, row.shard) for row in sharded_rows}
    )
    assert (
        shards_per_text["hot"] >= 3
        and sum(num_shards > 1 for num_shards in shards_per_text.values()) <= 7
    )


def test_null_duplicate_and_long_rows_each_get_a_slot(spark):
    rows = [(None, None), (None, None), (1, ""), (1, ""), (2, "long " * 300_000)]
    sharded_rows = assign_shards(
        add_conflicting_columns(create_documents_df(spark, rows), "Shard", "slot"), 3
    ).collect()
    assert sorted(group_slots_by_shard(sharded_rows).values()) == [[0], [0, 1], [0, 1]]
    assert all(map(clutter_is_intact, sharded_rows))


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(create_documents_df(spark, []), 8).collect() == []


def test_rows_with_equal_sort_keys_are_indexed_across_multiple_tasks(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        indexed_df, row_count = add_row_index(
            spark.range(0, 4000, numPartitions=8).withColumn("same", F.lit(1)),
            ["same"],
            "number",
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert row_count == 4000 and sorted(
        row.number for row in indexed_df.collect()
    ) == list(range(4000))
    assert len(indexed_df.inputFiles()) >= 4


def test_shards_are_written_in_parts_in_slot_order(spark, tmp_path):
    write_shards(
        assign_shards(create_ids_df(spark, 50), 2),
        str(tmp_path / "shards"),
        rows_per_part=10,
    )
    part_df = spark.read.parquet(str(tmp_path / "shards" / "shard=1" / "part=2"))
    assert [row.slot for row in part_df.collect()] == [20, 21, 22, 23, 24]

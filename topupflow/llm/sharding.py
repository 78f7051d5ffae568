"""Sharding by consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam, 2018).

Each shard owns many virtual nodes on a hash ring. A row is assigned to the owner of the first node
clockwise from its key's hash, skipping shards at capacity. Rows are assigned in ring order, so the
full assignment can be computed from the row counts between adjacent nodes.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topupflow.llm.rows import add_row_index
from topupflow.llm.tasks import apply_arrow_function
from topupflow.operators.columns import unique_column_name


@dataclass(frozen=True)
class Ring:
    """A hash ring of ascending ``points`` and their owning shards. A shard's points are independent of other shards."""

    points: np.ndarray
    owners: np.ndarray

    @classmethod
    def build(cls, num_shards: int, virtual_nodes: int) -> "Ring":
        node_names = (
            f"{shard}/{node}"
            for shard in range(num_shards)
            for node in range(virtual_nodes)
        )
        points = np.fromiter(map(xxhash.xxh64_intdigest, node_names), np.uint64).view(
            np.int64
        )
        order = np.argsort(points, kind="stable")
        return cls(points[order], order // virtual_nodes)

    def fill(self, arc_counts: Mapping[int, int], capacities: list[int]) -> np.ndarray:
        """Assign the rows in the arc before each point to shards, returning ``(first row, shard, first slot)`` runs."""
        runs = []
        loads = [0] * len(capacities)
        assigned_rows = 0
        point_index = 0
        for arc, remaining_rows in sorted(arc_counts.items()):
            point_index = max(point_index, arc)
            while remaining_rows:
                shard = self.owners[point_index % len(self.owners)]
                run_length = min(remaining_rows, capacities[shard] - loads[shard])
                if not run_length:
                    point_index += 1
                    continue
                runs.append((assigned_rows, shard, loads[shard]))
                loads[shard] += run_length
                assigned_rows += run_length
                remaining_rows -= run_length
        return np.array(runs, np.int64).reshape(-1, 3)


def compute_shard_capacities(num_rows: int, num_shards: int, slack: float) -> list[int]:
    """Split a total capacity of ``(1 + slack) * num_rows``, rounded up, evenly across shards."""
    base_capacity, remainder = divmod(
        num_rows + math.ceil(num_rows * slack), num_shards
    )
    return [base_capacity + (shard < remainder) for shard in range(num_shards)]


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    key: Column | str = "doc_id",
    virtual_nodes: int = 512,
    slack: float = 0.0,
) -> DataFrame:
    """Add each row's ``shard`` and ``slot``, its contiguous, zero-based index within the shard.

    No shard exceeds ``1 + slack`` times the mean row count, rounded up; with no slack, counts differ by
    at most one. Adding a shard moves only its share of the rows, plus rows affected by overflow.

    Rows with equal keys, including null, are consecutive in ``doc_id`` order and share a shard unless it
    reaches capacity. Duplicate rows each get a slot. Empty input produces empty output. All columns
    are shuffled once, so drop unneeded columns first.
    """
    if num_shards < 1 or virtual_nodes < 1 or slack < 0:
        raise ValueError(
            "shards and virtual_nodes must be positive, and slack must not be negative"
        )
    ring = Ring.build(num_shards, virtual_nodes)
    position_col = unique_column_name("position", docs)
    index_col = unique_column_name("number", docs)
    indexed_df, num_rows = add_row_index(
        docs.withColumn(position_col, F.xxhash64(key)),
        [position_col, "doc_id"],
        index_col,
    )

    def find_arcs(positions: pa.Array) -> list[np.ndarray]:
        return [np.searchsorted(ring.points, positions.to_numpy())]

    arc_counts_df = (
        apply_arrow_function(indexed_df, find_arcs, [position_col], "arc bigint")
        .groupBy("arc")
        .count()
    )
    first_rows, run_shards, first_slots = ring.fill(
        dict(arc_counts_df.collect()),
        compute_shard_capacities(num_rows, num_shards, slack),
    ).T

    def assign_batch(row_indices: pa.Array) -> list[np.ndarray]:
        run_indices = (
            np.searchsorted(first_rows, row_indices.to_numpy(), side="right") - 1
        )
        return [
            run_shards[run_indices],
            first_slots[run_indices] + row_indices.to_numpy() - first_rows[run_indices],
        ]

    return apply_arrow_function(
        indexed_df, assign_batch, [index_col], "shard int, slot bigint"
    ).drop(position_col, index_col)


def write_shards(
    sharded_df: DataFrame, path: str, rows_per_part: int = 100_000
) -> None:
    """Write the output of ``assign_shards`` to a new directory as ``shard=<s>/part=<p>``, each part sorted by slot.

    Parts are written in parallel, so shard size is not limited by what a single task can write.
    """
    parts_df = sharded_df.withColumn("part", F.floor(F.col("slot") / rows_per_part))
    sorted_df = parts_df.repartition("shard", "part").sortWithinPartitions(
        "shard", "part", "slot"
    )
    sorted_df.write.partitionBy("shard", "part").parquet(path)

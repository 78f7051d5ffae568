"""Exact top-k search by inner product with the no-random-access algorithm (Fagin, Lotem and Naor, 2003).

Queries and candidates are split into fixed-size blocks, and each pair of blocks is one unit of
work. Within a pair, every dimension is a sorted list that is scanned sequentially from both ends,
since a query's weight for it may be positive or negative.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topupflow.llm.rows import add_row_index
from topupflow.operators.ordered import top_n_per_group
from topupflow.shipping import ship_package

_MIN_DEPTH_STEP = 64
# Number of query-candidate pairs whose score bounds are held in memory at once.
_PAIR_BATCH_SIZE = 1 << 19


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return ``vec_id`` and a ``vector`` of ``floor(scale * x)`` for each component of ``embedding``.

    The integers are stored as doubles, which represent them exactly even beyond 64 bits.
    Rows with a null id or vector, or with a null or non-finite component, are dropped.
    """

    def quantize_component(x: Column) -> Column:
        scaled = x.cast("double") * scale
        return F.when(
            F.abs(scaled) < 2.0**53, F.floor(scaled).cast("double")
        ).otherwise(scaled)

    is_finite = F.forall("embedding", lambda x: F.abs(x.cast("double")) < np.inf)
    valid_df = embeddings.filter(F.col("vec_id").isNotNull() & is_finite)
    return valid_df.select(
        F.col("vec_id").cast("bigint"),
        F.transform("embedding", quantize_component).alias("vector"),
    )


def _iter_check_depths(size: int) -> Iterator[int]:
    """Yield the scan depths at which to check bounds, most densely near the ends and middle, where searches stop."""
    depth, middle = 0, (size + 1) // 2
    while depth < middle:
        depth = min(
            middle,
            depth + max(_MIN_DEPTH_STEP, min(3 * depth, 3 * (middle - depth) // 4)),
        )
        yield depth


class SortedLists:
    """Per-dimension index of candidate ``rows`` and ``values``, sorted by ascending value."""

    def __init__(self, vectors: np.ndarray):
        self.rows = np.argsort(vectors, axis=0, kind="stable")
        self.values = np.take_along_axis(vectors, self.rows, axis=0)

    def _read_inwards(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each depth with lower and upper bounds for every component. The cursor values bound unread ones."""
        size, num_dims = self.values.shape
        seen_values = np.zeros_like(self.values)
        is_seen = np.zeros((size, num_dims), bool)
        for prev_depth, depth in pairwise([0, *_iter_check_depths(size)]):
            for entries in (
                slice(prev_depth, depth),
                slice(size - depth, size - prev_depth),
            ):
                seen_values[self.rows[entries], np.arange(num_dims)] = self.values[
                    entries
                ]
                is_seen[self.rows[entries], np.arange(num_dims)] = True
            yield depth, *(
                np.where(is_seen, seen_values, self.values[cursor])
                for cursor in (depth - 1, size - depth)
            )

    def search(
        self, queries: np.ndarray, excluded_ranges: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (query, candidate) index pairs for each query's top ``k``, and each query's stopping depth.

        A query stops once no other candidate's upper bound reaches the k-th lower bound. Its row of
        ``excluded_ranges`` is the half-open range of candidates to skip. Scores are scaled so that the
        candidate index acts as a tie-breaker, with the lower index winning.
        """
        size = len(self.values)
        indices, kth = np.arange(size), max(size - k, 0)
        top_pairs = []
        depths = np.zeros(len(queries), np.int64)
        for depth, min_values, max_values in self._read_inwards():
            active_queries = np.flatnonzero(depths == 0)
            if not len(active_queries):
                break
            centres = ((max_values + min_values) * size).T
            radii = ((max_values - min_values) * size).T
            for batch in np.array_split(
                active_queries, -(-len(active_queries) * size // _PAIR_BATCH_SIZE)
            ):
                centre = queries[batch] @ centres - indices
                radius = np.abs(queries[batch]) @ radii
                is_allowed = (indices < excluded_ranges[batch, :1]) | (
                    indices >= excluded_ranges[batch, 1:]
                )
                lower_bounds = np.where(is_allowed, centre - radius, -np.inf)
                is_viable = is_allowed & (
                    centre + radius >= np.partition(lower_bounds, kth, axis=1)[:, [kth]]
                )
                is_resolved = np.count_nonzero(is_viable, axis=1) <= k
                query_idx, candidate_idx = np.nonzero(is_viable[is_resolved])
                top_pairs.append(
                    np.column_stack([batch[is_resolved][query_idx], candidate_idx])
                )
                depths[batch[is_resolved]] = depth
        return np.concatenate(top_pairs), depths


def _to_padded_matrices(*blocks: pa.Table) -> list[np.ndarray]:
    """Convert each block to a matrix of row vectors, zero-padded to a common width."""
    columns = [block["vector"].combine_chunks() for block in blocks]
    lengths = [column.value_lengths().to_numpy() for column in columns]
    width = max(1, *(length.max() for length in lengths))
    components = [column.flatten().to_numpy() for column in columns]
    matrices = [
        np.zeros((len(column), width), flat.dtype)
        for column, flat in zip(columns, components)
    ]
    for matrix, flat, length in zip(matrices, components, lengths):
        matrix[np.arange(width) < length[:, None]] = flat
    return matrices


def _to_python_ints(matrix: np.ndarray) -> np.ndarray:
    return np.frompyfunc(int, 1, 1)(matrix)


def _to_float64(matrix: np.ndarray) -> np.ndarray:
    return matrix.astype(np.float64, copy=False)


def _search_blocks(
    query_block: pa.Table, candidate_block: pa.Table, k: int
) -> pa.Table:
    candidate_block = candidate_block.sort_by("vec_id")
    query_ids = query_block["vec_id"].to_numpy()
    candidate_ids = candidate_block["vec_id"].to_numpy()
    queries, vectors = _to_padded_matrices(query_block, candidate_block)
    # Doubles multiply fastest and are exact up to 2 ** 53. Beyond that, fall back to Python integers.
    score_bound = int(np.abs(_to_float64(queries)).sum(axis=1).max()) * int(
        np.abs(_to_float64(vectors)).max()
    )
    cast_exact = (
        _to_float64
        if (4 * score_bound + 1) * len(candidate_ids) < 2**53
        else _to_python_ints
    )
    self_match_ranges = np.column_stack(
        [np.searchsorted(candidate_ids, query_ids, side) for side in ("left", "right")]
    )
    top_pairs, _ = SortedLists(cast_exact(vectors)).search(
        cast_exact(queries), self_match_ranges, k
    )
    # The bounds identify the top-k candidates, but their exact scores still need computing.
    query_idx, candidate_idx = top_pairs.T
    scores = _to_python_ints(
        (cast_exact(queries[query_idx]) * cast_exact(vectors[candidate_idx])).sum(
            axis=1
        )
    )
    # A 64-bit overflow only matters if the score is still in the top k after all blocks are merged.
    clipped = scores.clip(-(2**63), 2**63 - 1)
    columns = {
        "score": clipped.astype(np.int64),
        "overflow": np.sign(scores - clipped).astype(np.int32),
    }
    return pa.table(
        {
            "query_id": query_ids[query_idx],
            "vec_id": candidate_ids[candidate_idx],
            **columns,
        }
    )


def _assign_blocks(
    vectors: DataFrame, block_col: str, block_size: int
) -> tuple[DataFrame, int]:
    """Assign vectors round-robin to the fewest blocks of at most ``block_size`` rows; also return the block count."""
    indexed_df, num_rows = add_row_index(
        vectors.select("vec_id", "vector"), ["vec_id"], block_col
    )
    num_blocks = -(-num_rows // block_size)
    return (
        indexed_df.withColumn(
            block_col, (F.col(block_col) % max(num_blocks, 1)).cast("int")
        ),
        num_blocks,
    )


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    query_block: int = 8192,
    candidate_block: int = 8192,
) -> DataFrame:
    """Return up to ``k`` best candidates per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs must come from ``quantize``; other columns are ignored. Ties go to the smaller
    ``vec_id``, and a query never matches its own id. Vectors of unequal length are zero-padded.
    A duplicate candidate can occupy several ranks. Queries are deduplicated by id, keeping the smallest vector.
    If either input is empty, so is the result. A result score that overflows 64 bits raises an error.

    Neither side is broadcast, and no task holds more than one block of each. A task emits at most ``k`` rows
    per query. As with any exact search, the cost is queries times candidates, unless the bounds allow
    early termination, as they do when a few large components dominate the scores.
    """
    if k < 1:
        raise ValueError("k must be positive")
    ship_package(queries.sparkSession)
    query_df, num_query_blocks = _assign_blocks(
        queries.groupBy("vec_id").agg(F.min("vector").alias("vector")),
        "row",
        query_block,
    )
    candidate_df, num_candidate_blocks = _assign_blocks(
        candidates, "column", candidate_block
    )

    def replicate_and_group(vectors: DataFrame, block_col: str, num_blocks: int):
        replicated_df = vectors.withColumn(
            block_col,
            F.explode(F.slice(F.sequence(F.lit(0), F.lit(num_blocks)), 1, num_blocks)),
        )
        return replicated_df.groupBy("row", "column")

    block_pairs = replicate_and_group(query_df, "column", num_candidate_blocks).cogroup(
        replicate_and_group(candidate_df, "row", num_query_blocks)
    )
    local_top_k = block_pairs.applyInArrow(
        lambda left, right: _search_blocks(left, right, k),
        "query_id bigint, vec_id bigint, score bigint, overflow int",
    )
    global_top_k = top_n_per_group(
        local_top_k, ["query_id"], [F.desc("overflow"), F.desc("score"), "vec_id"], k
    )
    error_message = F.format_string(
        "the score of vectors %d and %d does not fit 64 bits", "query_id", "vec_id"
    )
    score = F.when(F.col("overflow") == 0, F.col("score")).otherwise(
        F.raise_error(error_message)
    )
    return global_top_k.select(
        "query_id", F.col("place").alias("rank"), "vec_id", score.alias("score")
    )

"""Near-duplicate detection using SimHash with pigeonhole blocking (Charikar, 2002; Manku, Jain and Das Sarma, 2007).

When their bits are split into blocks, fingerprints within Hamming distance ``d`` differ in at most ``d``
blocks. Bucketing on every combination of all but ``d`` blocks ensures each such pair shares a bucket.
"""

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topupflow.llm import arrays
from topupflow.llm.components import find_component_roots
from topupflow.llm.rows import document_key
from topupflow.llm.tasks import apply_arrow_function
from topupflow.operators.columns import unique_column_name
from topupflow.operators.reuse import materialize
from topupflow.operators.skew import salted_join

SEED = 42
_ALL_BITS = -1


def _compute_simhash(text: bytes, shingle_size: int) -> int:
    words = arrays.split_words(text)
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_size, len(words))))),
    )
    digests = np.frombuffer(
        b"".join(map(xxhash.xxh64_digest, shingles, repeat(SEED))), np.uint8
    )
    bits = np.unpackbits(digests).reshape(-1, 64)
    return int.from_bytes(
        np.packbits(bits.sum(axis=0, dtype=np.uint32) > len(bits) // 2), signed=True
    )


def with_fingerprints(docs: DataFrame, shingle_size: int = 3) -> DataFrame:
    """Add a 64-bit SimHash ``fingerprint``: the bits set in more than half of a text's XXH64 shingle hashes.

    Words are split on ASCII whitespace, with A-Z lowercased. Every occurrence of a shingle counts. A text with
    fewer than ``shingle_size`` words forms one shingle; a null text or one without words has fingerprint 0.
    """

    def compute_fingerprints(texts: pa.Array) -> list[list[int]]:
        return [
            [
                _compute_simhash(text, shingle_size)
                for text in arrays.to_bytes_list(texts)
            ]
        ]

    return apply_arrow_function(
        docs, compute_fingerprints, ["text"], "fingerprint bigint"
    )


def build_block_masks(bits: int, num_blocks: int, max_distance: int) -> list[int]:
    """Split the set ``bits`` into blocks and return a signed mask for each way to omit ``max_distance`` blocks."""
    bit_values = [
        -(1 << bit) if bit == 63 else 1 << bit for bit in range(64) if bits >> bit & 1
    ]
    block_masks = [sum(bit_values[block::num_blocks]) for block in range(num_blocks)]
    return [
        sum(selected_masks)
        for selected_masks in combinations(block_masks, num_blocks - max_distance)
    ]


def _find_spanning_edges(
    members: list[int], max_distance: int
) -> list[tuple[int, int]]:
    """Verify Hamming distances in a bucket and link each member to the smallest in its connected component."""
    unvisited, edges = np.unique(members), []
    while len(unvisited) > 1:
        component, unvisited = unvisited[:1].tolist(), unvisited[1:]
        for member in component:
            is_neighbour = (
                np.bitwise_count((unvisited ^ member).view(np.uint64)) <= max_distance
            )
            component += unvisited[is_neighbour].tolist()
            unvisited = unvisited[~is_neighbour]
        edges += [(member, component[0]) for member in component[1:]]
    return edges


def _assign_buckets(fingerprints_df: DataFrame, masks: Column) -> DataFrame:
    exploded_df = fingerprints_df.withColumn("mask", F.explode(masks))
    bucket = F.xxhash64(
        "bucket", "mask", F.col("fingerprint").bitwiseAND(F.col("mask"))
    )
    return exploded_df.select("fingerprint", bucket.alias("bucket"))


def _find_near_duplicate_edges(
    fingerprints_df: DataFrame, max_distance: int, num_blocks: int, bucket_size: int
) -> DataFrame:
    """Return edges between distinct fingerprints that form the same components as all near-duplicate pairs.

    Emits at most one edge per bucket member. Buckets larger than ``bucket_size`` are not truncated:
    they are split again on the bits that still vary until every sub-bucket is within the limit.
    """

    def verify_buckets(buckets: pa.Array) -> list[list]:
        return [
            [
                _find_spanning_edges(members, max_distance)
                for members in buckets.to_pylist()
            ]
        ]

    def build_split_masks(varying_masks: pa.Array) -> list[list]:
        masks = {
            bits: build_block_masks(bits, max_distance + 1, max_distance)
            for bits in varying_masks.unique().to_pylist()
        }
        return [[masks[bits] for bits in varying_masks.to_pylist()]]

    initial_masks = F.array(
        *(
            F.lit(mask).cast("bigint")
            for mask in build_block_masks(_ALL_BITS, num_blocks, max_distance)
        )
    )
    members_df = _assign_buckets(
        fingerprints_df.withColumn("bucket", F.lit(0)), initial_masks
    )
    varying_bits = (
        F.bit_or("fingerprint").bitwiseXOR(F.bit_and("fingerprint")).alias("varying")
    )
    is_within_limit = F.col("count") <= bucket_size
    finalized_df = None
    while True:
        buckets_df = materialize(
            members_df.groupBy("bucket")
            .agg(F.count("*").alias("count"), varying_bits)
            .filter("count > 1")
        )
        candidates_df = salted_join(members_df, buckets_df, "bucket")
        is_last_pass = buckets_df.filter(~is_within_limit).isEmpty()
        candidates_df = candidates_df if is_last_pass else materialize(candidates_df)
        finalized_df = (
            candidates_df.filter(is_within_limit)
            if finalized_df is None
            else finalized_df.unionByName(candidates_df.filter(is_within_limit))
        )
        if is_last_pass:
            break
        members_df = _assign_buckets(
            apply_arrow_function(
                candidates_df.filter(~is_within_limit),
                build_split_masks,
                ["varying"],
                "masks array<bigint>",
            ),
            F.col("masks"),
        )
    grouped_df = finalized_df.groupBy("bucket").agg(
        F.collect_list("fingerprint").alias("members")
    )
    verified_df = apply_arrow_function(
        grouped_df,
        verify_buckets,
        ["members"],
        "links array<struct<node: bigint, parent: bigint>>",
    )
    return verified_df.select(F.inline("links"))


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_size: int = 3,
    max_distance: int = 3,
    num_blocks: int | None = None,
    bucket_size: int = 4096,
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``fingerprint``, ``component_id`` and ``is_first`` for each row of ``docs``.

    Fingerprints within Hamming distance ``max_distance`` are connected, and ``component_id`` is the smallest
    ``doc_id`` in the connected component. ``is_first`` marks that document, with ties broken by the smallest
    text hash. Null and empty texts have fingerprint 0 and are grouped like any other. Rows with a null ID
    are also grouped, but can be first only if every ID in the group is null. Duplicate rows each get
    a result, other columns are ignored, and empty input produces empty output.

    Fingerprints are deduplicated before the search. ``num_blocks`` (default ``max_distance + 3``) and
    ``bucket_size`` affect only performance: more blocks produce more, smaller buckets.
    """
    num_blocks = num_blocks or max_distance + 3
    if not 0 <= max_distance < num_blocks <= 64 or bucket_size < 2**max_distance:
        raise ValueError(
            "max_distance must be below blocks, and a bucket must hold 2 ** max_distance fingerprints"
        )
    fingerprints_df = materialize(
        with_fingerprints(docs, shingle_size).select(
            document_key().alias("key"), "fingerprint"
        )
    )
    sort_key = F.struct(F.col("key.doc_id").isNull().alias("unnamed"), "key")
    fingerprint_counts_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(
            F.min(sort_key).alias("first"), F.count("*").alias("count")
        )
    )
    roots_df = find_component_roots(
        _find_near_duplicate_edges(
            fingerprint_counts_df.select("fingerprint"),
            max_distance,
            num_blocks,
            bucket_size,
        )
    )
    joined_df = fingerprint_counts_df.join(
        roots_df.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    components_df = materialize(
        joined_df.withColumn("root", F.coalesce("root", "fingerprint"))
    )
    representatives_df = components_df.groupBy("root").agg(
        F.min("first")["key"].alias("first")
    )
    groups_df = salted_join(
        components_df.drop("first"),
        representatives_df,
        "root",
        counts=roots_df.groupBy("root").count(),
    )
    return salted_join(
        fingerprints_df, groups_df, "fingerprint", counts=fingerprint_counts_df
    ).select(
        "key.*",
        "fingerprint",
        F.col("first.doc_id").alias("component_id"),
        (F.col("key") == F.col("first")).alias("is_first"),
    )


def deduplicate_by_group(docs: DataFrame, groups_df: DataFrame) -> DataFrame:
    """Keep one copy of the first document in each group from ``find_near_duplicate_groups``, with all its columns."""
    key_col = unique_column_name("key", docs)
    representatives_df = (
        groups_df.filter("is_first")
        .select(F.struct("doc_id", "text_hash").alias(key_col))
        .distinct()
    )
    return (
        docs.withColumn(key_col, document_key())
        .dropDuplicates([key_col])
        .join(representatives_df, key_col, "left_semi")
        .drop(key_col)
    )

"""Benchmark decontamination: find documents that contain exact or approximate matches of evaluation items.

Texts are normalized to lowercase letters and digits, with each run of other characters collapsed to one space.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topupflow.llm import arrays, folding
from topupflow.llm.qgrams import ExcerptIndex, QGramIndex
from topupflow.llm.rows import document_key, add_row_index
from topupflow.llm.tasks import apply_arrow_function
from topupflow.operators.columns import unique_column_name
from topupflow.operators.reuse import (
    create_local_dataframe,
    materialize,
    materialize_for_join,
)

_PADDING = 0
_MATCHES_SCHEMA = (
    "quotes array<struct<item: int, start: int, end: int, passages: int, edits: int>>"
)


def split_overlapping_passages(text: str, passage_chars: int) -> list[str]:
    """Split a text into evenly sized passages of at most ``passage_chars`` characters, with 50% overlap."""
    num_strides = 2 * math.ceil(len(text) / passage_chars)
    return [
        text[len(text) * i // num_strides : len(text) * (i + 2) // num_strides]
        for i in range(num_strides - 1)
    ]


def _iter_passages_with_continuations(
    item: str, passage_chars: int, excerpt_chars: int
) -> Iterator[tuple[str, str | None]]:
    """Yield each passage with the continuation that completes excerpts starting in it, or None for odd-indexed passages."""
    end = 0
    for i, passage in enumerate(split_overlapping_passages(item, passage_chars)):
        if i % 2:
            yield passage, None
        else:
            end += len(passage)
            yield passage, item[end : end + excerpt_chars - 1]


def _find_matches(
    texts: Sequence[str],
    qgram_index: QGramIndex,
    items: Sequence[int],
    excerpt_index: ExcerptIndex,
    excerpt_items: Sequence[int],
) -> Iterator[tuple[int, tuple]]:
    """Yield a row index and match summary per matching text and item. Padding prevents alignments from spanning texts."""
    padding_len = int(qgram_index.budgets.max()) + 1
    folded = folding.fold_code_points(
        (" " * padding_len).join(["", *texts, ""]), folding.LETTERS_AND_DIGITS
    )
    offsets = padding_len + arrays.sizes_to_offsets(
        len(text) + padding_len for text in texts
    )
    folded[offsets[:, None] - np.arange(1, padding_len + 1)] = _PADDING
    positions = folding.collapsed_space_indices(folded)
    text = folded[positions]
    matches_by_row_item = defaultdict(list)
    passage_matches = (
        (items[passage], passage, *rest)
        for passage, *rest in qgram_index.occurrences(text).tolist()
    )
    excerpt_matches = (
        (excerpt_items[chunk], None, start, end, None)
        for chunk, start, end in excerpt_index.occurrences(text)
    )
    for item, passage, start, end, edits in chain(passage_matches, excerpt_matches):
        row = np.searchsorted(offsets, positions[(start + end) // 2], side="right") - 1
        first, last = positions.take([start, end - 1], mode="clip") - offsets[row]
        matches_by_row_item[row, item].append(
            (max(first, 0), min(last + 1, len(texts[row])), passage, edits)
        )
    for (row, item), matches in matches_by_row_item.items():
        starts, ends, passages, edits = zip(*matches)
        min_edits = min(set(edits) - {None}, default=None)
        yield row, (
            item,
            min(starts),
            max(ends),
            len(set(passages) - {None}),
            min_edits,
        )


def _scan_passage_block(
    docs_df: DataFrame,
    block_df: DataFrame,
    q: int,
    error_rate: float,
    excerpt_chars: int,
) -> DataFrame:
    """Search all documents for one block of passages, without a shuffle, and materialize the matches."""
    spark = docs_df.sparkSession
    rows = block_df.orderBy("number").collect()
    item_indices = {
        item_id: i
        for i, item_id in enumerate(dict.fromkeys(row.item_id for row in rows))
    }
    broadcast_block = spark.sparkContext.broadcast(
        [(row.passage, row.sequels, item_indices[row.item_id]) for row in rows]
    )
    indexes = []

    def search_batch(texts: pa.Array) -> list[list]:
        matches = [[] for _ in range(len(texts))]
        if broadcast_block.value:
            if not indexes:
                passages, _, items = zip(*broadcast_block.value)
                chunks = [
                    (passage + suffix, item)
                    for passage, suffixes, item in broadcast_block.value
                    for suffix in suffixes
                ]
                excerpt_index = ExcerptIndex(
                    [chunk for chunk, _ in chunks], excerpt_chars
                )
                indexes.extend(
                    [
                        QGramIndex(passages, q, error_rate),
                        items,
                        excerpt_index,
                        [item for _, item in chunks],
                    ]
                )
            for row, match in _find_matches(arrays.to_string_list(texts), *indexes):
                matches[row].append(match)
        return [matches]

    id_type = block_df.schema["item_id"].dataType.simpleString()
    item_ids_df = F.broadcast(
        create_local_dataframe(
            spark, list(item_indices.items()), f"item_id {id_type}, item int"
        )
    )
    scanned_df = apply_arrow_function(
        docs_df.withColumn("key", document_key()),
        search_batch,
        ["text"],
        _MATCHES_SCHEMA,
    )
    matches_df = materialize(
        scanned_df.select("key.*", F.inline("quotes"))
        .join(item_ids_df, "item")
        .drop("item")
    )
    broadcast_block.destroy()
    return matches_df


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    error_rate: float = 0.1,
    q: int = 8,
    passage_chars: int = 160,
    min_chars: int = 30,
    block_passages: int = 10_000,
    excerpt_chars: int = 80,
) -> DataFrame:
    """Return one row per document and matching item in ``benchmark_df`` (``item_id``, ``text``).

    Items are split into overlapping passages of up to ``passage_chars``. A document matches an item if it
    contains a passage with at most ``error_rate`` edits per character, which is guaranteed if it contains
    the whole item at that rate. It also matches if it contains any exact ``excerpt_chars``-character
    substring of the item. ``start`` and ``end`` span all matches, as code point offsets into the original
    text. ``passages`` is the number of matched passages and ``edits`` is their minimum edit distance; both
    are 0 for excerpt-only matches. ``text_hash`` distinguishes texts that share a ``doc_id``.

    Null items are skipped, as are items shorter than ``min_chars``, which are too common to indicate
    contamination. Null and empty texts never match. Null IDs are preserved, and duplicate rows are reported
    once. Other columns are ignored, and the result is empty if either input is empty.

    The benchmark is broadcast in blocks of ``block_passages``, and the corpus is scanned once per block.
    """
    if not 0 <= error_rate * q < 1 or not 0 < q <= min(min_chars, passage_chars // 2):
        raise ValueError(
            "the q-gram lemma needs error_rate * q below 1, and passages of at least q characters"
        )
    if excerpt_chars < 1:
        raise ValueError("excerpt_chars must be positive")

    def split_items(texts: pa.Array) -> list[list]:
        items = (
            folding.normalize_text(text, folding.LETTERS_AND_DIGITS).strip()
            for text in arrays.to_string_list(texts)
        )
        sizes = passage_chars, excerpt_chars
        return [
            [
                (
                    list(_iter_passages_with_continuations(item, *sizes))
                    if len(item) >= min_chars
                    else []
                )
                for item in items
            ]
        ]

    items_df = apply_arrow_function(
        benchmark_df,
        split_items,
        ["text"],
        "passages array<struct<passage: string, sequel: string>>",
    )
    exploded_df = items_df.select("item_id", F.inline("passages"))
    deduplicated_df = exploded_df.groupBy("item_id", "passage").agg(
        F.collect_set("sequel").alias("sequels")
    )
    passages_df, num_passages = add_row_index(
        deduplicated_df, ["item_id", "passage"], "number"
    )
    block_id = F.floor(F.col("number") / block_passages)
    texts_df = docs_df.select("doc_id", "text")
    blocks = (
        passages_df.filter(block_id == i)
        for i in range(math.ceil(num_passages / block_passages) or 1)
    )
    matches_df = reduce(
        DataFrame.union,
        (
            _scan_passage_block(texts_df, block_df, q, error_rate, excerpt_chars)
            for block_df in blocks
        ),
    )
    aggregations = {"start": F.min, "end": F.max, "passages": F.sum, "edits": F.min}
    return (
        matches_df.distinct()
        .groupBy("doc_id", "item_id", "text_hash")
        .agg(*(agg_func(name).alias(name) for name, agg_func in aggregations.items()))
        .select("doc_id", "item_id", *aggregations, "text_hash")
    )


def drop_contaminated(docs_df: DataFrame, contamination_df: DataFrame) -> DataFrame:
    """Drop the documents flagged by ``find_contamination``, leaving all other rows unchanged."""
    join_key = unique_column_name("key", docs_df)
    flagged_df = materialize_for_join(
        contamination_df.select(
            F.struct("doc_id", "text_hash").alias(join_key)
        ).distinct()
    )
    return (
        docs_df.withColumn(join_key, document_key())
        .join(flagged_df, join_key, "left_anti")
        .drop(join_key)
    )

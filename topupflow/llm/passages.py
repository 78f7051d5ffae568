"""Substring deduplication: find exact and near-duplicate passages copied from an earlier document.

1. Short k-mers narrow the corpus down to the *regions* that overlap enough with other documents.
2. Within those, each k-mer seed is joined to its first occurrence, so the number of region pairs is
   linear, not quadratic, in the number of documents that share a passage. Identical regions are
   paired up front, and only one of them is split into k-mers.
3. Most pairs share only a phrase. *Sketches* (one byte per word) filter out those that cannot align.
4. The seeds of the remaining candidate pairs are chained and aligned (``chaining``).

Pairs are joined to their sketches and words in batches no larger than the regions, so scratch space
scales with the size of the corpus rather than the number of pairs.
"""

import math
import re
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache, cached_property, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from topupflow.llm import arrays
from topupflow.llm.chaining import align_passages
from topupflow.llm.rows import document_key, add_row_index
from topupflow.llm.sharing import PLACE_BITS, Seeded, first_occurrences, shared_places
from topupflow.llm.tasks import apply_arrow_function
from topupflow.operators.columns import unique_column_name
from topupflow.operators.reuse import Store, materialize, staging, materialize_for_join
from topupflow.operators.skew import salted_join
from topupflow.session import unless_set

_REGION_WORDS = 1 << PLACE_BITS
_WORD_BYTES = 4
# Shuffle overhead per pair, excluding its words, and the minimum byte budget for a batch of pairs.
_PAIR_BYTES = 32
_BATCH_BYTES = 1 << 26
# Word hashes are effectively random bytes, so only their frequencies make them compressible.
_ZSTD_PARQUET_CONF = {"spark.sql.parquet.compression.codec": "zstd"}
_LINK_MULTIPLIER = 0x2545F4914F6CDD1D
_WORD = re.compile(rb"\S+\s*")
_REGIONS_SCHEMA = (
    "regions array<struct<offset: int, words: binary, marks: binary, n_marks: int>>"
)
_PAIRS_SCHEMA = "region bigint, source bigint, copy_from int, copy_to int, source_from int, source_to int, seeds array<bigint>"
_ALIGNMENTS_TYPE = "array<struct<start: int, end: int, source_start: int, source_end: int, edits: int>>"


def _hash_words(text: bytes) -> np.ndarray:
    return np.array(list(map(zlib.crc32, arrays.split_words(text))), np.uint32)


@cache
def _multipliers(k: int) -> np.ndarray:
    return np.array([xxhash.xxh64_intdigest(str(i)) | 1 for i in range(k)], np.uint64)


def _hash_kmers(words: np.ndarray, k: int) -> np.ndarray:
    if len(words) < k:
        return np.empty(0, np.int64)
    return np.correlate(words.astype(np.uint64), _multipliers(k)).view(np.int64)


def _hash_kmers_at(words: np.ndarray, k: int, positions: np.ndarray) -> np.ndarray:
    """Hash the k-mers at the given ascending positions, processing only the words that they cover."""
    sizes = np.minimum(np.diff(positions, append=len(words)), k)
    starts = np.cumsum(sizes) - sizes
    return _hash_kmers(
        words[np.repeat(positions - starts, sizes) + np.arange(sizes.sum())], k
    )[starts]


def _find_minimizers(kmers: np.ndarray, window: int, starts: np.ndarray) -> np.ndarray:
    """Return the position of the smallest k-mer in the window at each start. Adjacent windows usually share it."""
    if not len(starts):
        return starts
    return sliding_window_view(kmers, window)[starts].argmin(axis=1) + starts


def _deduplicate_sorted(values: np.ndarray) -> np.ndarray:
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def _hash_seed_pairs(
    seeds: np.ndarray, positions: np.ndarray, min_gap: int, max_gap: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and left seed index of each pair of seeds ``min_gap`` to ``max_gap`` positions apart."""
    starts = np.searchsorted(positions, positions + min_gap)
    ends = np.searchsorted(positions, positions + max_gap, side="right")
    left = np.repeat(np.arange(len(positions)), ends - starts)
    right = np.arange(len(left)) + (ends - np.cumsum(ends - starts))[left]
    return seeds[left] * _LINK_MULTIPLIER + seeds[right], left


def _bigram_buckets(sketches: pa.Array) -> np.ndarray:
    """Return a bucket for each bigram in the flattened sketches: the sketch index, then an 11-bit bigram hash."""
    words, sizes = arrays.flatten_bytes(sketches)
    buckets = np.repeat(np.arange(len(sizes)) << 11, sizes)[:-1]
    buckets += words[:-1].astype(np.uint16) << 3 ^ words[1:]
    return buckets


def _build_sketches(regions: pa.Array) -> list[list[bytes]]:
    return [[words[::_WORD_BYTES] for words in regions.to_pylist()]]


def _find_shared_seeds(seeds: DataFrame, owner_col: str) -> DataFrame:
    """Return rows whose ``seed`` occurs with multiple ``owner_col`` values, adding the smallest as ``first``."""
    seed_stats = seeds.groupBy("seed").agg(
        F.min(owner_col).alias("first"),
        F.max(owner_col).alias("last"),
        F.count("*").alias("count"),
    )
    return salted_join(
        seeds,
        materialize(seed_stats.filter(F.col("first") < F.col("last")).drop("last")),
        "seed",
    )


def _sum_column(df: DataFrame, column: Column | str) -> int:
    return df.agg(F.sum(column)).first()[0] or 0


def _batch_byte_budget(regions: DataFrame) -> int:
    """Return the size limit in bytes for a batch of pairs."""
    return max(_sum_column(regions, F.length("words")), _BATCH_BYTES)


def _join_region_words(
    pairs: DataFrame, regions: DataFrame, word_bytes: int
) -> DataFrame:
    """Join each pair to both its regions, sliced to the words around the seeds. Skewed source keys are salted."""

    def side_columns(side: str) -> list[Column]:
        start = F.col(f"{side}_from") * word_bytes
        end = F.col(f"{side}_to") * word_bytes
        other_cols = (
            F.col(name).alias(f"{side}_{name}")
            for name in regions.columns
            if name not in ("region", "words")
        )
        return [
            F.substring("words", start + 1, end - start).alias(f"{side}_words"),
            *other_cols,
        ]

    # Force a sort-merge join: pairs are so compact on disk that Spark would broadcast far too many of them.
    copies = (
        pairs.hint("merge")
        .join(regions, "region")
        .select(*pairs.columns, *side_columns("copy"))
    )
    sources = regions.withColumnRenamed("region", "source")
    joined = salted_join(
        copies, sources, "source", counts=pairs.groupBy("source").count()
    )
    return joined.select(*copies.columns, *side_columns("source"))


def _process_in_batches(
    pairs: DataFrame,
    regions: DataFrame,
    word_bytes: int,
    byte_budget: int,
    process_batch: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Join pairs to their words in batches. ``process_batch`` must materialize its output to free scratch space."""
    total_bytes = _sum_column(
        pairs, (F.col("copy_to") - F.col("copy_from")) * word_bytes + _PAIR_BYTES
    )
    num_batches = total_bytes // byte_budget + 1
    batch_id = F.pmod(F.xxhash64("region"), num_batches)
    results = (
        process_batch(
            _join_region_words(pairs.filter(batch_id == i), regions, word_bytes)
        )
        for i in range(num_batches)
    )
    return reduce(DataFrame.unionByName, results)


@dataclass(frozen=True)
class PassageSearch:
    """Search for duplicate passages of ``min_words`` or more, with at most ``1 - min_similarity`` edits per word.

    A passage's first and last words match its source. Short seeds are all k-mers of ``seed_words``
    words, or fewer if the allowed edits could break every such k-mer (four words by default). Each
    passage therefore shares seeds with its source, and is extended up to ``max_gap`` words beyond them.

    In a large corpus most phrases first occur in an unrelated document, so two more seed types are
    used to reach the true source. Linked seeds pair two minimizers (over ``window`` k-mers of
    ``seed_words`` words) that are ``max_gap // 2`` to ``max_gap`` apart, with any edits between them.
    Long seeds are all k-mers of ``min_words`` words, and cover every exact duplicate.
    """

    min_words: int = 50
    min_similarity: float = 0.8
    seed_words: int = 5
    window: int = 12
    max_gap: int = 50

    def __post_init__(self):
        if (
            not 0 < self.min_similarity <= 1
            or not 0 < self.window <= self.max_gap
            or self.seed_words < 1
        ):
            raise ValueError(
                "min_similarity must be in (0, 1], window in 1..max_gap, and seed_words positive"
            )
        if (
            not 2 * self.window + 2 * self.seed_words - 2
            <= self.min_words
            <= _REGION_WORDS // 2
        ):
            raise ValueError(
                "a passage must be long enough to hold two seeds side by side"
            )

    def _intact_share(self, k: int) -> float:
        return 1 - k * (1 - self.min_similarity) - 1e-9

    def _fewest_intact(self, k: int) -> int:
        """Return a lower bound on the intact k-mers in the shortest passage. Each edit breaks at most ``k``."""
        return math.ceil(self._intact_share(k) * self.min_words - (k - 1))

    @cached_property
    def _short_words(self) -> int:
        return next(
            (k for k in range(self.seed_words, 1, -1) if self._fewest_intact(k) > 0), 1
        )

    def _dense_enough(self, positions: np.ndarray, k: int) -> bool:
        """Check whether any span has the minimum number of shared k-mers for a passage of its length."""
        min_matches = self._fewest_intact(k)
        min_density = self._intact_share(k)
        if not 0 < min_matches <= len(positions):
            return min_matches <= 0
        surplus = np.arange(len(positions)) - min_density * positions
        gains = surplus[min_matches - 1 :] - np.minimum.accumulate(
            surplus[: len(positions) - min_matches + 1]
        )
        return gains.max() >= (min_density - 1) * k

    def _marks(self, docs: DataFrame, store: Store) -> DataFrame:
        """Return the positions (``marks``) of the short seeds that each ``holder`` shares with another."""
        k = self._short_words
        shared_positions = shared_places(
            docs, lambda text: _hash_kmers(_hash_words(text), k), store
        )
        return shared_positions.filter(F.size("marks") >= self._fewest_intact(k))

    def _cut_regions(
        self, text: bytes, hits: np.ndarray
    ) -> Iterator[tuple[int, bytes, bytes, int]]:
        """Yield a region around each dense cluster of seed hits. Long ones are split with ``min_words - 1`` overlap."""
        gaps = np.flatnonzero(hits[1:] - hits[:-1] > 2 * self.max_gap) + 1
        clusters = (
            hits[start:end] for start, end in pairwise([0, *gaps.tolist(), len(hits)])
        )
        clusters = [
            cluster
            for cluster in clusters
            if self._dense_enough(cluster, self._short_words)
        ]
        words = _hash_words(text) if clusters else None
        for cluster in clusters:
            start, end = max(cluster[0] - self.max_gap, 0), min(
                cluster[-1] + self.seed_words + self.max_gap, len(words)
            )
            for offset in range(
                start, end - self.min_words + 1, _REGION_WORDS - self.min_words + 1
            ):
                chunk = words[offset : min(end, offset + _REGION_WORDS)]
                positions = cluster - offset
                hit_mask = np.zeros(len(chunk), bool)
                hit_mask[
                    positions[
                        (positions >= 0) & (positions <= len(chunk) - self._short_words)
                    ]
                ] = True
                yield offset, chunk.tobytes(), np.packbits(
                    hit_mask
                ).tobytes(), np.count_nonzero(hit_mask)

    def _regions(self, docs: DataFrame) -> DataFrame:
        """Return regions numbered in corpus order, with hashed ``words`` and a one-bit-per-word ``marks`` bitmap."""

        def extract_regions(texts: pa.Array, hit_lists: pa.Array) -> list[list]:
            positions = (hits.values.to_numpy() for hits in hit_lists)
            return [
                [
                    list(self._cut_regions(*row))
                    for row in zip(arrays.to_bytes_list(texts), positions)
                ]
            ]

        # Use integer ids directly: they never take more shuffle space than their hash would.
        is_integral = isinstance(docs.schema["doc_id"].dataType, IntegralType)
        keyed_docs = docs.withColumn(
            "holder",
            F.col("doc_id").cast("bigint") if is_integral else F.xxhash64("doc_id"),
        )
        with staging(docs.sparkSession) as stage:
            # Force a sort-merge join: position runs are so compact on disk that Spark would broadcast far too many.
            docs_with_hits = keyed_docs.join(
                self._marks(keyed_docs, stage).hint("merge"), "holder"
            ).withColumn("key", document_key())
            doc_regions = apply_arrow_function(
                docs_with_hits.dropDuplicates(["holder", "key"]),
                extract_regions,
                ["text", "marks"],
                _REGIONS_SCHEMA,
            )
            regions = stage(doc_regions.select("key.*", F.inline("regions")))
            return add_row_index(regions, ["doc_id", "text_hash", "offset"], "region")[
                0
            ]

    def _region_seeds(self, regions: pa.Array, bitmaps: pa.Array) -> Seeded:
        """Return candidate seeds, their rows and positions. A long seed requires all its short seeds to be shared."""
        (words, sizes), (bits, bitmap_sizes) = arrays.flatten_bytes(
            regions
        ), arrays.flatten_bytes(bitmaps)
        words = words.view(np.uint32)
        sizes = sizes // _WORD_BYTES
        offsets = arrays.sizes_to_offsets(sizes)
        rows = np.repeat(np.arange(len(sizes)), sizes)
        hits, bit_offsets = np.flatnonzero(
            np.unpackbits(bits).view(bool)
        ), arrays.sizes_to_offsets(8 * bitmap_sizes)
        hits -= np.repeat(
            (bit_offsets - offsets)[:-1], np.diff(hits.searchsorted(bit_offsets))
        )

        def find_candidate_starts(k: int) -> np.ndarray:
            last_hits = hits[k - self._short_words :]
            first_hits = hits[: len(last_hits)]
            return first_hits[
                (last_hits - first_hits == k - self._short_words)
                & (rows[first_hits] == rows[last_hits])
            ]

        kmers = _hash_kmers(words, self.seed_words)
        anchors = find_candidate_starts(self.seed_words)
        last_rows = rows[self.window + self.seed_words - 2 :]
        is_minimizer = np.zeros(len(kmers), bool)
        is_minimizer[
            _find_minimizers(
                kmers, self.window, np.flatnonzero(rows[: len(last_rows)] == last_rows)
            )
        ] = True
        anchors = anchors[is_minimizer[anchors]]
        long_starts = find_candidate_starts(self.min_words)
        links, left = _hash_seed_pairs(
            kmers[anchors],
            anchors + rows[anchors] * self.max_gap,
            self.max_gap // 2,
            self.max_gap,
        )
        _, unique_idx = np.unique(links + rows[anchors[left]], return_index=True)
        seeds = [
            _hash_kmers_at(words, self._short_words, hits),
            links[unique_idx],
            _hash_kmers_at(words, self.min_words, long_starts),
        ]
        positions = np.concatenate([hits, anchors[left[unique_idx]], long_starts])
        return (
            np.concatenate(seeds),
            rows[positions],
            positions - offsets[rows[positions]],
        )

    def _paired(self, addresses: np.ndarray, first_addresses: np.ndarray) -> pa.Table:
        """Return each region pair's word range on both sides, and the first seed of each run along a diagonal."""
        (region, copy_pos), (source, source_pos) = np.divmod(
            addresses, _REGION_WORDS
        ), np.divmod(first_addresses, _REGION_WORDS)
        diagonal_key = (source_pos - copy_pos << PLACE_BITS + 1) + copy_pos
        order = np.lexsort((diagonal_key, source, region))
        region = region[order]
        source = source[order]
        copy_pos = copy_pos[order]
        source_pos = source_pos[order]
        is_start = (np.diff(region, prepend=-1) != 0) | (
            np.diff(source, prepend=-1) != 0
        )
        pair_starts = np.flatnonzero(is_start)
        is_start[1:] |= np.diff(diagonal_key[order]) > self._short_words
        run_starts = np.flatnonzero(is_start)
        columns = {"region": region[pair_starts], "source": source[pair_starts]}
        for side, positions in (
            ("copy", copy_pos.astype(np.int32)),
            ("source", source_pos.astype(np.int32)),
        ):
            columns[f"{side}_from"] = np.maximum(
                np.minimum.reduceat(positions, pair_starts) - self.max_gap, 0
            )
            columns[f"{side}_to"] = (
                np.maximum.reduceat(positions, pair_starts)
                + self.min_words
                + self.max_gap
            )
        offsets = np.append(run_starts.searchsorted(pair_starts), len(run_starts))
        return pa.table(
            {
                **columns,
                "seeds": pa.ListArray.from_arrays(
                    offsets, copy_pos[run_starts] << PLACE_BITS | source_pos[run_starts]
                ),
            }
        )

    def _pairs(self, regions: DataFrame, store: Store) -> DataFrame:
        """Pair each region with the earlier regions where its seeds first occur, including seed positions in both."""
        # Each seed hit yields a short seed and, inside a duplicate passage, a long one too.
        estimated_seeds = 2 * _sum_column(regions, "n_marks")
        seed_inputs = regions.select("words", "marks", "region")
        return first_occurrences(
            seed_inputs,
            self._region_seeds,
            estimated_seeds,
            self._paired,
            _PAIRS_SCHEMA,
            store,
        )

    def _identical_pairs(self, regions: DataFrame) -> DataFrame:
        """Pair exact duplicate regions by hashing them whole. Each pair needs only one seed, at its start."""
        region_hashes = regions.select(
            F.xxhash64("words").alias("seed"),
            F.struct("doc_id", "region").alias("holder"),
            (F.length("words") / _WORD_BYTES).cast("int").alias("size"),
        )
        duplicates = _find_shared_seeds(region_hashes, "holder").filter(
            F.col("first.doc_id") < F.col("holder.doc_id")
        )
        bounds = {"from": F.lit(0), "to": F.col("size")}
        return duplicates.select(
            "holder.region",
            F.col("first.region").alias("source"),
            *(
                pos.alias(f"{side}_{bound}")
                for side in ("copy", "source")
                for bound, pos in bounds.items()
            ),
            F.array(F.lit(0).cast("bigint")).alias("seeds"),
        )

    def _may_align(self, copy: np.ndarray, source: np.ndarray) -> bool:
        """Check whether enough word bigrams are shared. This avoids aligning most texts that only share a phrase."""
        copy_bigrams = _hash_kmers(copy, 2)
        source_bigrams = np.sort(_hash_kmers(source, 2))
        return self._dense_enough(
            np.flatnonzero(
                source_bigrams.take(
                    source_bigrams.searchsorted(copy_bigrams), mode="clip"
                )
                == copy_bigrams
            ),
            2,
        )

    def _sketches_may_align(
        self, copies: pa.Array, sources: pa.Array
    ) -> list[np.ndarray]:
        """Prefilter pairs by sketch. Equal words have equal sketches, so no pair that passes ``_may_align`` is lost.

        A vectorised check runs first: a dense span must reach the minimum bigram count within twice the expected length.
        """
        min_matches = self._fewest_intact(2)
        if min_matches <= 0:
            return [np.ones(len(copies), bool)]
        in_source = np.zeros(len(copies) << 11, bool)
        buckets = _bigram_buckets(copies)
        in_source[_bigram_buckets(sources)] = True
        hits = np.flatnonzero(in_source[buckets])
        last_hits = hits[min_matches - 1 :]
        first_hits = hits[: len(last_hits)]
        is_dense = last_hits - first_hits <= 2 * min_matches / self._intact_share(2)
        start_pairs = buckets[first_hits[is_dense]] >> 11
        end_pairs = buckets[last_hits[is_dense]] >> 11
        is_candidate = np.zeros(len(copies), bool)
        for pair in _deduplicate_sorted(start_pairs[start_pairs == end_pairs]).tolist():
            sides = (
                np.frombuffer(side[pair].as_buffer(), np.uint8)
                for side in (copies, sources)
            )
            is_candidate[pair] = self._may_align(*sides)
        return [is_candidate]

    def _promising_pairs(
        self, regions: DataFrame, byte_budget: int, store: Store
    ) -> DataFrame:
        """Return the candidate pairs that pass the sketch prefilter."""

        def filter_candidates(pairs: DataFrame) -> DataFrame:
            word_cols = ["copy_words", "source_words"]
            flagged = apply_arrow_function(
                pairs, self._sketches_may_align, word_cols, "promising boolean"
            )
            return store(flagged.filter("promising").drop("promising", *word_cols))

        with staging(regions.sparkSession) as stage:
            pairs = self._pairs(regions, stage)
            sketches = stage(
                apply_arrow_function(
                    regions.select("region", "words"),
                    _build_sketches,
                    ["words"],
                    "words binary",
                )
            )
            return _process_in_batches(
                pairs, sketches, 1, byte_budget, filter_candidates
            )

    def _align(
        self, copies: pa.Array, sources: pa.Array, *position_cols: pa.Array
    ) -> list[list]:
        alignments = []
        thresholds = (self._short_words, self.min_words, self.min_similarity)
        for *sides, seeds, copy_from, source_from in zip(
            copies, sources, *(col.to_pylist() for col in position_cols)
        ):
            copy, source = (
                np.frombuffer(side.as_buffer(), np.uint32) for side in sides
            )
            starts = [
                (seed // _REGION_WORDS - copy_from, seed % _REGION_WORDS - source_from)
                for seed in seeds
            ]
            is_candidate = self._may_align(copy, source)
            alignments.append(
                align_passages(copy.tolist(), source.tolist(), starts, *thresholds)
                if is_candidate
                else []
            )
        return [alignments]

    def _passages(self, pairs: DataFrame) -> DataFrame:
        cross_doc_pairs = pairs.filter(F.col("copy_doc_id") != F.col("source_doc_id"))
        inputs = ["copy_words", "source_words", "seeds", "copy_from", "source_from"]
        aligned = apply_arrow_function(
            cross_doc_pairs, self._align, inputs, f"found {_ALIGNMENTS_TYPE}"
        ).select("*", F.inline("found"))
        copy_offset, source_offset = (
            F.col(f"{side}_offset") + F.col(f"{side}_from")
            for side in ("copy", "source")
        )
        max_length = F.greatest(
            F.col("end") - F.col("start"), F.col("source_end") - F.col("source_start")
        )
        return aligned.select(
            F.col("copy_doc_id").alias("doc_id"),
            *(
                (copy_offset + F.col(bound)).alias(f"{bound}_word")
                for bound in ("start", "end")
            ),
            "source_doc_id",
            *(
                (source_offset + F.col(bound)).alias(f"{bound}_word")
                for bound in ("source_start", "source_end")
            ),
            "edits",
            (1 - F.col("edits") / max_length).alias("similarity"),
            F.col("copy_text_hash").alias("text_hash"),
        )

    def find(self, docs: DataFrame) -> DataFrame:
        """Return one row per duplicate passage. Words are split on ASCII whitespace, ignoring ASCII case.

        ``doc_id`` and ``text_hash`` identify the text with the duplicate, and ``start_word`` and ``end_word``
        give its span (zero-based, end-exclusive). ``source_doc_id``, always smaller, and the source span locate
        the original. ``edits`` counts word substitutions, insertions and deletions in the alignment found, and
        ``similarity`` is ``1 - edits / length`` for the longer side. A document's passages may overlap.

        Duplicates within a document, or between rows with the same id, are not reported; a duplicated row is
        reported once. Rows with a null id or text are skipped, other columns are ignored, and empty input
        gives an empty result. A passage of over 65,536 words is reported in overlapping chunks.
        """
        with unless_set(docs.sparkSession, _ZSTD_PARQUET_CONF), staging(
            docs.sparkSession
        ) as stage:
            regions = self._regions(docs.select("doc_id", "text").dropna())
            byte_budget = _batch_byte_budget(regions)
            identical_pairs = stage(self._identical_pairs(regions))
            deduped_regions = regions.join(
                materialize_for_join(identical_pairs.select("region")),
                "region",
                "left_anti",
            )
            pairs = self._promising_pairs(
                deduped_regions, byte_budget, stage
            ).unionByName(identical_pairs)
            region_ids = materialize_for_join(
                pairs.select(
                    F.explode(F.array("region", "source")).alias("region")
                ).distinct()
            )
            paired_regions = stage(
                regions.drop("marks", "n_marks").join(region_ids, "region", "left_semi")
            )
            return _process_in_batches(
                pairs,
                paired_regions,
                _WORD_BYTES,
                byte_budget,
                lambda batch: materialize(self._passages(batch)),
            )


def _remove_spans(text: bytes, spans: list[list[int]]) -> str:
    words = _WORD.findall(text)
    for start, end in spans:
        words[start:end] = [b""] * (end - start)
    return (text[: len(text) - len(text.lstrip())] + b"".join(words)).decode(
        errors="replace"
    )


def remove_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """Remove duplicate passages and their trailing whitespace from the documents, keeping first occurrences.

    No rows are dropped; a full duplicate becomes empty text. Texts without passages, including nulls, are unchanged.
    """
    key_col, spans_col, deduped_col = (
        unique_column_name(name, docs) for name in ("key", "spans", "rest")
    )
    grouped = passages.groupBy(F.struct("doc_id", "text_hash").alias(key_col))
    spans_by_doc = materialize_for_join(
        grouped.agg(F.collect_set(F.array("start_word", "end_word")).alias(spans_col))
    )

    def deduplicate_batch(texts: pa.Array, span_lists: pa.Array) -> list[list]:
        return [
            [
                spans and _remove_spans(text, spans)
                for text, spans in zip(
                    arrays.to_bytes_list(texts), span_lists.to_pylist()
                )
            ]
        ]

    joined = docs.withColumn(key_col, document_key()).join(
        spans_by_doc, key_col, "left"
    )
    deduped = apply_arrow_function(
        joined,
        deduplicate_batch,
        [F.when(F.col(spans_col).isNotNull(), F.col("text")), spans_col],
        f"{deduped_col} string",
    )
    return deduped.withColumn("text", F.coalesce(deduped_col, "text")).drop(
        key_col, spans_col, deduped_col
    )

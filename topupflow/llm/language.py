"""Compression-based language identification: a text compresses best with a dictionary of its own language.

Texts are normalized to lowercase letters first, so that case, digits and markup do not prevent dictionary matches.
"""

from collections.abc import Mapping
from itertools import groupby

import numpy as np
import pyarrow as pa
import regex
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topupflow.llm import arrays, folding
from topupflow.llm.tasks import apply_arrow_function
from topupflow.operators.ordered import top_n_per_group
from topupflow.operators.reuse import create_local_dataframe

UNDETERMINED = "und"

# Compress in segments, since back-references within a long text would mask the differences between dictionaries.
SEGMENT_BYTES = 1024
# Zstandard stores a block uncompressed unless it saves several bytes. Padding ensures short texts get compressed too.
_PADDING_SUFFIX = bytes(64)
# Lazy matching with a four-byte minimum finds the short words and syllables that distinguish languages.
_ZSTD_SEARCH_PARAMS = {
    "strategy": zstandard.STRATEGY_LAZY2,
    "min_match": 4,
    "search_log": 4,
    "window_log": 19,
    "hash_log": 17,
}
_LETTER = regex.compile(r"\p{L}")


def _normalize_letters(text: str) -> bytes:
    return folding.normalize_text(f" {text} ", folding.LETTERS).encode()


def train_dictionaries(
    labelled_df: DataFrame,
    sample_rows: int = 512,
    excerpt_chars: int = 256,
    max_languages: int = 256,
) -> dict[str, bytes]:
    """Build a raw-content compression dictionary for each value of ``lang``.

    Each dictionary holds ``excerpt_chars`` characters from each of at most ``sample_rows`` distinct texts.
    Texts and excerpts are sampled by text hash, so the result is independent of IDs, duplicates and row order.
    Rows with a null or ``und`` label, or with no letters, are ignored; empty input yields no dictionaries.
    To bound the model size, more than ``max_languages`` labels raises ``ValueError``.
    """
    valid_df = labelled_df.filter(
        (F.col("lang") != UNDETERMINED) & F.col("text").rlike(_LETTER.pattern)
    )
    texts_df = valid_df.select(
        "lang", "text", F.shiftrightunsigned(F.xxhash64("text"), 1).alias("draw")
    )
    # Downsample first so that the input size of each language's task is independent of the corpus size.
    fractions_df = texts_df.groupBy("lang").agg(
        (2 * sample_rows / F.approx_count_distinct("draw")).alias("share")
    )
    fraction_rows = fractions_df.take(max_languages + 1)
    if len(fraction_rows) > max_languages:
        raise ValueError(f"the labels name more than {max_languages} languages")
    start = (
        F.col("draw") % F.greatest(F.length("text") - excerpt_chars + 1, F.lit(1)) + 1
    )
    sampled_df = (
        texts_df.join(
            F.broadcast(
                create_local_dataframe(
                    labelled_df.sparkSession, fraction_rows, fractions_df.schema
                )
            ),
            "lang",
        )
        .filter(F.col("draw") / 2.0**63 <= F.col("share"))
        .select(
            "lang",
            "draw",
            F.substring("text", start.cast("int"), excerpt_chars).alias("excerpt"),
        )
        .distinct()
    )
    rows_by_lang = groupby(
        sorted(top_n_per_group(sampled_df, ["lang"], ["draw"], sample_rows).collect()),
        lambda row: row.lang,
    )
    return {
        lang: _normalize_letters(" ".join(row.excerpt for row in rows))
        for lang, rows in rows_by_lang
    }


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    settings = zstandard.ZstdCompressionParameters(
        **_ZSTD_SEARCH_PARAMS, write_content_size=False, write_dict_id=False
    )
    dictionary.precompute_compress(compression_params=settings)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=settings)


def _compressed_sizes(
    texts: list[bytes], compressors: list[zstandard.ZstdCompressor]
) -> np.ndarray:
    """Return the compressed size in bytes per text (row) and compressor (column), excluding headers and padding."""
    sizes = np.zeros((len(texts), len(compressors)))
    segment_starts = [
        (row, start)
        for row, text in enumerate(texts)
        for start in range(0, len(text), SEGMENT_BYTES)
    ]
    rows = np.array([row for row, _ in segment_starts], np.int64)
    segments = [
        texts[row][start : start + SEGMENT_BYTES] + _PADDING_SUFFIX
        for row, start in segment_starts
    ]
    for column, compressor in enumerate(compressors):
        overhead = len(compressor.compress(_PADDING_SUFFIX))
        lengths = [
            max(len(compressor.compress(segment)) - overhead, 1) for segment in segments
        ]
        sizes[:, column] = np.bincount(rows, lengths, len(texts))
    return sizes


def identify_languages(
    docs_df: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = 0.01
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``rejected`` columns, classifying each full text independently.

    ``lang_pred`` is the language whose dictionary gives the smallest compressed size, with ties broken
    alphabetically. ``score`` is the fraction of bytes saved relative to the runner-up, from 0 to 1, and a text
    is ``rejected`` if its score is below ``min_margin``. A no-dictionary baseline can also be the
    runner-up, so text that benefits from no dictionary is rejected.

    Texts that are null, empty or have no letters are labelled ``und``, scored 0 and rejected, as are all
    texts if there are no dictionaries. Duplicate rows are preserved; empty input yields empty output.
    """
    languages = sorted(dictionaries)
    if not languages:
        return docs_df.withColumns(
            {
                "lang_pred": F.lit(UNDETERMINED),
                "score": F.lit(0.0),
                "rejected": F.lit(True),
            }
        )
    broadcast_dicts = docs_df.sparkSession.sparkContext.broadcast(
        [*(dictionaries[language] for language in languages), b""]
    )
    compressors: list[zstandard.ZstdCompressor] = []

    def classify_batch(texts: pa.Array) -> list[np.ndarray]:
        if not compressors:
            compressors.extend(map(_build_compressor, broadcast_dicts.value))
        strings = arrays.to_string_list(texts)
        sizes = _compressed_sizes(list(map(_normalize_letters, strings)), compressors)
        rows = np.arange(len(sizes))
        best = sizes[:, :-1].argmin(axis=1)
        best_sizes = sizes[rows, best]
        sizes[rows, best] = np.inf
        margin = 1 - best_sizes / sizes.min(axis=1)
        has_letters = np.array([bool(_LETTER.search(text)) for text in strings])
        score = np.where(has_letters, margin.clip(0, 1), 0.0)
        return [
            np.where(has_letters, np.array(languages)[best], UNDETERMINED),
            score,
            ~has_letters | (score < min_margin),
        ]

    return apply_arrow_function(
        docs_df,
        classify_batch,
        ["text"],
        "lang_pred string, score double, rejected boolean",
    )

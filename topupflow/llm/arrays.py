"""Helpers for representing strings and ragged lists as flat NumPy arrays. Null strings are treated as empty."""

from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def to_bytes_list(texts: pa.Array) -> list[bytes]:
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def to_string_list(texts: pa.Array) -> list[str]:
    """Decode to Python strings, replacing invalid bytes with U+FFFD because Spark does not validate UTF-8."""
    return [text.decode(errors="replace") for text in to_bytes_list(texts)]


def split_words(text: bytes) -> list[bytes]:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    return text.lower().split()


def contains(texts: pa.Array, pattern: str) -> list[bool]:
    """Check whether each text contains a regex match. This RE2 check is much faster than finding matches with ``re``."""
    return pc.match_substring_regex(texts, pattern).fill_null(False).to_pylist()


def sizes_to_offsets(sizes: Iterable[int]) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the final end offset."""
    return np.cumsum([0, *sizes])


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the final end offset."""
    return np.flatnonzero(
        np.concatenate([[True], values[1:] != values[:-1], [len(values) > 0]])
    )


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a binary array and the length of each value."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]], np.diff(
        offsets
    )


def to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def to_list_array(parts: Sequence[np.ndarray]) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        sizes_to_offsets(map(len, parts)), np.concatenate(parts)
    )

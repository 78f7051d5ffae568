"""Approximate multi-pattern matching using the q-gram lemma (Jokinen and Ukkonen, 1991; Rasmussen et al., 2006).

An edit changes at most ``q`` q-grams and shifts the alignment by at most one diagonal. If a pattern of
``m`` characters matches with ``k`` edits, at least ``m - q + 1 - k * q`` of its q-grams therefore fall within
a band of ``k + 1`` diagonals. Only bands that reach this threshold are aligned, with no false negatives.
"""

from collections.abc import Iterator, Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from topupflow.llm import arrays

_HASH_MULTIPLIER = np.uint32(2654435761)
_HASH_MULTIPLIER_64 = 0x2545F4914F6CDD1D
_DIAGONAL_BITS = 32
_DIAGONAL_MASK = (1 << _DIAGONAL_BITS) - 1
# Candidate bands that start in the same block of this many diagonals are aligned together.
_BAND_STRIDE = 16
_HITS_AT_ONCE = 1 << 21
_BAND_BATCH_SIZE = 2048


def _hashes(code_points: np.ndarray, q: int, num_bits: int) -> np.ndarray:
    """Hash each q-gram to a table slot. Collisions can only add candidate bands, never remove them."""
    num_qgrams = max(len(code_points) - q + 1, 0)
    hashes = np.zeros(num_qgrams, np.uint32)
    for offset in range(q):
        hashes += code_points[offset : offset + num_qgrams]
        hashes *= _HASH_MULTIPLIER
    return hashes >> np.uint32(32 - num_bits)


def _hash_qgrams_64(code_points: np.ndarray, q: int) -> np.ndarray:
    """Compute a 64-bit hash for each q-gram, doubling the hashed length on each pass until it reaches ``q``."""
    hashes = code_points * np.uint64(_HASH_MULTIPLIER_64)
    hashed_length = 1
    while step := min(hashed_length, q - hashed_length):
        hashes = (
            hashes[:-step] * np.uint64(pow(_HASH_MULTIPLIER_64, hashed_length, 1 << 64))
            + hashes[step:]
        )
        hashed_length += step
    return hashes


class ExcerptIndex:
    """Exact-match index of every pattern substring of ``length`` characters."""

    _SLOT_BITS = 24

    def __init__(self, patterns: Sequence[str], length: int):
        self.length = length
        self._characters = arrays.to_code_points("".join(patterns))
        offsets = arrays.sizes_to_offsets(map(len, patterns))
        self._owners = np.repeat(np.arange(len(patterns)), np.diff(offsets))
        starts = np.flatnonzero(
            np.arange(offsets[-1]) + length <= offsets[self._owners + 1]
        )
        hashes = _hash_qgrams_64(self._characters, length)[starts]
        order = np.argsort(hashes)
        self._hashes = hashes[order]
        self._starts = starts[order]
        self._occupied = np.zeros(1 << self._SLOT_BITS, bool)
        self._occupied[self._slots(hashes)] = True

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(64 - self._SLOT_BITS)).view(np.int64)

    def occurrences(self, text: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Yield possibly overlapping ``(pattern ID, start, end)`` spans that cover all exact matches in the text."""
        hashes = _hash_qgrams_64(text, self.length)
        positions = np.flatnonzero(self._occupied.take(self._slots(hashes)))
        starts, ends = (
            self._hashes.searchsorted(hashes[positions], side)
            for side in ("left", "right")
        )
        cumulative_hits = np.cumsum(ends - starts)
        total_hits = (ends - starts).sum()
        batch_size = _HITS_AT_ONCE // self.length + 1
        for batch_start in range(0, total_hits, batch_size):
            hit_indices = np.arange(
                batch_start, min(batch_start + batch_size, total_hits)
            )
            qgram_indices = cumulative_hits.searchsorted(hit_indices, "right")
            text_starts = positions[qgram_indices]
            pattern_starts = self._starts[
                ends[qgram_indices] - cumulative_hits[qgram_indices] + hit_indices
            ]
            text_windows, pattern_windows = (
                sliding_window_view(code_points, self.length)
                for code_points in (text, self._characters)
            )
            is_match = (
                text_windows[text_starts] == pattern_windows[pattern_starts]
            ).all(axis=1)
            keys = np.unique(
                (self._owners[pattern_starts[is_match]] << _DIAGONAL_BITS)
                + text_starts[is_match]
            )
            first_keys = keys[np.diff(keys, prepend=-2) != 1]
            last_keys = keys[np.diff(keys, append=-2) != 1]
            yield from zip(
                first_keys >> _DIAGONAL_BITS,
                first_keys & _DIAGONAL_MASK,
                (last_keys & _DIAGONAL_MASK) + self.length,
            )


class QGramIndex:
    """Approximate-match index of patterns with at least ``q`` characters.

    Each pattern's edit budget is ``error_rate`` times its length, rounded down. The budget is reduced
    if the pattern is too short for the lemma to guarantee one intact q-gram.
    """

    def __init__(self, patterns: Sequence[str], q: int, error_rate: float):
        self.q = q
        self.lengths = np.array([len(pattern) for pattern in patterns])
        self.budgets = np.minimum(
            (self.lengths * error_rate + 1e-9).astype(int), (self.lengths - q) // q
        )
        self.thresholds = self.lengths - q + 1 - self.budgets * q
        self.longest = int(self.lengths.max())
        self.patterns = np.stack(
            [arrays.to_code_points(pattern.ljust(self.longest)) for pattern in patterns]
        )
        is_qgram_start = np.arange(self.longest) <= self.lengths[:, None] - q
        pattern_ids, offsets = np.nonzero(is_qgram_start)
        self._bits = min(len(pattern_ids).bit_length() + 5, 23)
        slots = _hashes(self.patterns.ravel(), q, self._bits)[
            np.flatnonzero(is_qgram_start)
        ]
        # An entry plus a text position packs the pattern ID and diagonal (offset to stay positive) into one integer.
        self._entries = ((pattern_ids << _DIAGONAL_BITS) + self.longest - offsets)[
            np.argsort(slots)
        ]
        used_slots, slot_sizes = np.unique(slots, return_counts=True)
        self._slot_ends = np.zeros((1 << self._bits) + 1, np.int32)
        self._slot_ends[used_slots + 1] = slot_sizes
        self._occupied = self._slot_ends[1:] > 0
        np.cumsum(self._slot_ends, out=self._slot_ends)

    def _hits(self, text: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the sorted, packed (pattern ID, diagonal) keys of all q-gram hits, one text chunk at a time.

        Consecutive chunks overlap by at least the length of a match.
        """
        slots = _hashes(text, self.q, self._bits)
        positions = np.flatnonzero(self._occupied.take(slots))
        slots = slots[positions]
        slot_starts = self._slot_ends.take(slots)
        slot_sizes = self._slot_ends.take(slots + 1) - slot_starts
        hit_offsets = np.cumsum(slot_sizes) - slot_sizes
        start = 0
        while start < len(positions):
            next_start = np.searchsorted(
                hit_offsets, hit_offsets[start] + _HITS_AT_ONCE
            )
            chunk = slice(start, next_start + 2 * self.longest)
            entry_indices = np.repeat(
                slot_starts[chunk] - (hit_offsets[chunk] - hit_offsets[start]),
                slot_sizes[chunk],
            )
            entry_indices += np.arange(len(entry_indices))
            yield np.sort(
                self._entries.take(entry_indices)
                + np.repeat(positions[chunk], slot_sizes[chunk])
            )
            start = next_start

    def passing_bands(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the pattern ID and lowest diagonal (rounded down) of each band that meets the q-gram threshold.

        A band starts at every diagonal. It has at least ``t`` hits if the ``t``-th hit from its start lies inside it.
        """
        candidate_bands = [np.empty(0, np.int64)]
        lookahead = self.thresholds.min() - 1
        for hits in self._hits(text):
            first_indices = np.flatnonzero(
                hits[lookahead:] - hits[: max(len(hits) - lookahead, 0)]
                <= self.budgets.max()
            )
            pattern_ids = hits[first_indices] >> _DIAGONAL_BITS
            last_indices = first_indices + self.thresholds[pattern_ids] - 1
            meets_threshold = (last_indices < len(hits)) & (
                hits.take(last_indices, mode="clip") - hits[first_indices]
                <= self.budgets[pattern_ids]
            )
            candidate_bands.append(
                np.unique(hits[first_indices[meets_threshold]] & -_BAND_STRIDE)
            )
        bands = np.unique(np.concatenate(candidate_bands))
        return bands >> _DIAGONAL_BITS, (bands & _DIAGONAL_MASK) - self.longest

    def _align(
        self, text: np.ndarray, pattern_ids: np.ndarray, diagonals: np.ndarray
    ) -> np.ndarray:
        """Return ``(pattern ID, start, end, edits)`` for the best alignment of each full pattern within its band.

        The dynamic program is vectorized across bands and advances one pattern character at a time. Each
        cell stores its edit distance times the band width, plus the diagonal where its alignment started.
        """
        margin = int(self.budgets.max())
        width = _BAND_STRIDE + 2 * margin
        min_diagonals = diagonals - margin
        lengths = self.lengths[pattern_ids]
        windows = text.take(
            min_diagonals + np.arange(self.longest + width)[:, None], mode="clip"
        )
        diagonal_offsets = np.arange(width, dtype=np.int32)[:, None]
        cells = np.repeat(diagonal_offsets, len(pattern_ids), axis=1)
        final_cells = np.empty_like(cells)
        for row, code_points in enumerate(
            self.patterns[pattern_ids].T[: lengths.max()]
        ):
            next_cells = cells + (windows[row : row + width] != code_points) * np.int32(
                width
            )
            np.minimum(next_cells[:-1], cells[1:] + width, out=next_cells[:-1])
            cells = (
                np.minimum.accumulate(next_cells - diagonal_offsets * width)
                + diagonal_offsets * width
            )
            np.copyto(final_cells, cells, where=lengths == row + 1)
        edit_distances, start_offsets = np.divmod(final_cells.min(axis=0), width)
        return np.column_stack(
            [
                pattern_ids,
                min_diagonals + start_offsets,
                min_diagonals + lengths + final_cells.argmin(axis=0),
                edit_distances,
            ]
        )

    def occurrences(self, text: np.ndarray) -> np.ndarray:
        """Return ``(pattern ID, start, end, edits)`` for each verified band. The text must be padded at both ends."""
        pattern_ids, diagonals = self.passing_bands(text)
        batches = (
            slice(start, start + _BAND_BATCH_SIZE)
            for start in range(0, len(pattern_ids), _BAND_BATCH_SIZE)
        )
        alignments = np.vstack(
            [
                np.empty((0, 4), np.int64),
                *(
                    self._align(text, pattern_ids[batch], diagonals[batch])
                    for batch in batches
                ),
            ]
        )
        return alignments[alignments[:, 3] <= self.budgets[alignments[:, 0]]]

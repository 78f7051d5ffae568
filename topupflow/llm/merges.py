"""SentencePiece BPE merging with seeded BPE-dropout (Kudo and Richardson, 2018; Provilkov et al., 2020).

A priority queue holds every adjacent symbol pair that forms a piece, highest score first with ties
going to the leftmost. Each popped pair is either merged, which enqueues the new adjacent pairs, or
dropped permanently. A hash of the text's key, the pair's position and its piece id decides which.
"""

import heapq
from collections.abc import Mapping
from itertools import pairwise

import numpy as np
import pandas as pd

# Bucket widths for vectorised merging. Each run of symbols is padded to the smallest width that fits it.
_WIDTHS = (1, 4, 8, 12, 32)
_PIECE_BITS = 24
_COLUMN_BITS = 5
_NO_PAIR = 1 << 62
_UINT64_MASK = (1 << 64) - 1


def mix64(value):
    """Apply the SplitMix64 finaliser to a Python integer or a ``uint64`` array."""
    value = (value ^ value >> 30) * 0xBF58476D1CE4E5B9 & _UINT64_MASK
    return (value ^ value >> 27) * 0x94D049BB133111EB & _UINT64_MASK


class MergeTable:
    """BPE merge rules and their ranks. ``pieces`` maps each piece's text to its id and score."""

    def __init__(self, pieces: Mapping[str, tuple[int, float]]):
        scores = sorted({score for _, score in pieces.values()}, reverse=True)
        ranks = {score: rank for rank, score in enumerate(scores)}
        # A queue entry packs the rank, the column (filled in later) and the piece id, and sorts in that order.
        self._entries = {}
        for text, (piece_id, score) in pieces.items():
            for left, right in (
                (text[:split], text[split:]) for split in range(1, len(text))
            ):
                if left in pieces and right in pieces:
                    pair = pieces[left][0] << _PIECE_BITS | pieces[right][0]
                    self._entries[pair] = (
                        ranks[score] << (_COLUMN_BITS + _PIECE_BITS) | piece_id
                    )
        self._pairs = pd.Index(list(self._entries), np.int64)
        self._pair_entries = np.array([*self._entries.values(), _NO_PAIR])
        bigrams = {
            pair
            for text in pieces
            for pair in pairwise(text)
            if pair[0] in pieces and pair[1] in pieces
        }
        self._joinable = pd.Index(
            [
                pieces[left][0] << _PIECE_BITS | pieces[right][0]
                for left, right in bigrams
            ],
            np.int64,
        )

    def _lookup(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._pair_entries.take(
            self._pairs.get_indexer(left << _PIECE_BITS | right)
        )

    def merge(self, symbols: np.ndarray, keys: np.ndarray, dropout: float) -> None:
        """Merge single-character pieces in place; -1 marks a symbol that was merged into its predecessor.

        ``keys`` holds a hash key for each position. A merge cannot span a character bigram that occurs
        in no piece, so the runs between such boundaries have independent queues. The first and last
        symbols must be unmergeable sentinels.
        """
        threshold = min(int(dropout * 2**64), _UINT64_MASK)
        is_boundary = (
            self._joinable.get_indexer(symbols[:-1] << _PIECE_BITS | symbols[1:]) < 0
        )
        boundaries = np.flatnonzero(is_boundary) + 1
        starts = boundaries[:-1]
        sizes = np.diff(boundaries)
        entries = self._lookup(symbols[:-1], symbols[1:])
        for prev_width, width in pairwise(_WIDTHS):
            in_bucket = (prev_width < sizes) & (sizes <= width)
            columns = np.arange(width)[:, None]
            queues = np.where(
                columns < sizes[in_bucket],
                entries.take(starts[in_bucket] + columns, mode="clip"),
                _NO_PAIR,
            )
            self._merge_short_runs(
                symbols,
                keys,
                threshold,
                starts[in_bucket],
                queues | columns << _PIECE_BITS,
            )
        for start, size in zip(starts[sizes > _WIDTHS[-1]], sizes[sizes > _WIDTHS[-1]]):
            run = slice(start - 1, start + size + 1)
            symbols[run] = self._merge_long_run(
                symbols[run].tolist(), keys[run].tolist(), threshold
            )

    def _merge_short_runs(
        self,
        symbols: np.ndarray,
        keys: np.ndarray,
        threshold: int,
        starts: np.ndarray,
        queues: np.ndarray,
    ) -> None:
        """Merge all runs at once, popping one entry per run per step. ``queues`` has shape (symbols, runs)."""
        prev_pos = np.arange(-1, len(symbols) - 1)
        next_pos = np.arange(1, len(symbols) + 1)
        while len(starts):
            best = queues.min(axis=0)
            run = np.flatnonzero(best < _NO_PAIR)
            if 2 * len(run) <= len(starts):
                starts = starts[run]
                queues = queues.take(run, axis=1)
                continue
            best = best[run]
            cells = queues.ravel()
            num_runs = len(starts)
            piece_id = best & (1 << _PIECE_BITS) - 1
            column = best >> _PIECE_BITS & (1 << _COLUMN_BITS) - 1
            pos = starts[run] + column
            cells[column * num_runs + run] = _NO_PAIR
            accepted = np.flatnonzero(
                mix64(keys[pos] ^ piece_id.view(np.uint64)) >= threshold
            )
            run = run[accepted]
            piece_id = piece_id[accepted]
            column = column[accepted]
            pos = pos[accepted]
            removed_pos = next_pos[pos]
            left, right = prev_pos[pos], next_pos[removed_pos]
            symbols[pos], symbols[removed_pos], next_pos[pos], prev_pos[right] = (
                piece_id,
                -1,
                right,
                pos,
            )
            cells[(column + removed_pos - pos) * num_runs + run] = _NO_PAIR
            # A run's first symbol has no left neighbour, so that entry is written to its own cell and then overwritten.
            left_column = np.maximum(column + left - pos, 0)
            cells[left_column * num_runs + run] = (
                self._lookup(symbols[left], piece_id) | left_column << _PIECE_BITS
            )
            cells[column * num_runs + run] = (
                self._lookup(piece_id, symbols[right]) | column << _PIECE_BITS
            )

    def _merge_long_run(
        self, symbols: list[int], keys: list[int], threshold: int
    ) -> list[int]:
        """Merge a single run using a heap, so that a text without spaces takes O(n log n) time."""
        prev_pos = list(range(-1, len(symbols) - 1))
        next_pos = list(range(1, len(symbols) + 1))
        heap: list[tuple[int, int, int]] = []

        def pair_at(pos: int) -> int:
            return symbols[pos] << _PIECE_BITS | symbols[next_pos[pos]]

        def push_candidate(pos: int) -> None:
            if (pair := pair_at(pos)) in self._entries:
                heapq.heappush(heap, (self._entries[pair] >> _PIECE_BITS, pos, pair))

        for pos in range(len(symbols) - 1):
            push_candidate(pos)
        while heap:
            _, pos, pair = heapq.heappop(heap)
            piece_id = self._entries[pair] & (1 << _PIECE_BITS) - 1
            if pair_at(pos) == pair and mix64(keys[pos] ^ piece_id) >= threshold:
                removed_pos = next_pos[pos]
                symbols[pos], symbols[removed_pos] = piece_id, -1
                next_pos[pos], prev_pos[next_pos[removed_pos]] = (
                    next_pos[removed_pos],
                    pos,
                )
                push_candidate(prev_pos[pos])
                push_candidate(pos)
        return symbols

"""Local alignment of two word sequences: extend shared seeds, chain the matches and align the gaps."""

import math
from bisect import bisect_left, bisect_right
from collections import deque
from collections.abc import Iterable, Iterator, Sequence
from itertools import count, pairwise
from typing import NamedTuple

import numpy as np

Words = Sequence[int]

# Chaining penalty per skipped word in either sequence; each matched word scores 1.
GAP_COST = 0.1
# X-drop extension of chain ends: the penalty per edit, in words, and the drop from the best score that stops the search.
_EDIT_PENALTY = 3
_X_DROP = 12
# Maximum edits per word in the flanks when extending a match into a passage, since unrelated texts share words by chance.
_UNRELATED_THRESHOLD = 0.8


class Alignment(NamedTuple):
    """An alignment of target words ``start:end`` with source words ``source_start:source_end``."""

    start: int
    end: int
    source_start: int
    source_end: int
    edits: int = 0

    @property
    def similarity(self) -> float:
        return 1 - self.edits / max(
            self.end - self.start, self.source_end - self.source_start
        )


class MaxFenwickTree:
    """A Fenwick tree for prefix-maximum queries over ``(score, item)`` entries."""

    _NOTHING = (-math.inf, -1)

    def __init__(self, size: int):
        self._nodes = [self._NOTHING] * (size + 1)

    def offer(self, index: int, entry: tuple[float, int]) -> None:
        node = index + 1
        while node < len(self._nodes):
            self._nodes[node] = max(self._nodes[node], entry)
            node += node & -node

    def best(self, prefix_len: int) -> tuple[float, int]:
        entry = self._NOTHING
        while prefix_len:
            entry = max(entry, self._nodes[prefix_len])
            prefix_len -= prefix_len & -prefix_len
        return entry


def _find_match_end(target: Words, source: Words, pos: int, diagonal: int) -> int:
    """Return the target end offset of the exact match starting at ``target[pos]`` and ``source[pos + diagonal]``."""
    limit = min(len(target), len(source) - diagonal)
    while pos < limit and target[pos] == source[pos + diagonal]:
        pos += 1
    return pos


def _is_redundant(
    before: Alignment, match: Alignment, after: Alignment, min_words: int
) -> bool:
    """Check whether a match is covered by two passage-length neighbours, or is an inner unit of a short tandem repeat."""
    if min(before.end - before.start, after.end - after.start) >= min_words:
        return before.start <= match.start and after.start <= before.end
    same_source = before.source_start == match.source_start == after.source_start
    return same_source and after.start < match.end < match.start + min_words


def find_exact_matches(
    target: Words, source: Words, seeds: Iterable[tuple[int, int]], min_words: int
) -> list[Alignment]:
    """Extend seeds (position pairs) into maximal exact matches, skipping those that add no coverage.

    Repetitive text matches on every diagonal and would otherwise produce one match per word.
    """
    matches, end_by_diagonal, max_end = [], {}, 0
    for start, source_start in sorted(seeds):
        diagonal = source_start - start
        if start < end_by_diagonal.get(diagonal, 0):
            continue
        if (
            start < max_end
            and _find_match_end(target, source, max_end, diagonal) == max_end
        ):
            continue
        end = end_by_diagonal[diagonal] = _find_match_end(
            target, source, start, diagonal
        )
        if end > max(start, max_end):
            while (
                min(start, start + diagonal) > 0
                and target[start - 1] == source[start + diagonal - 1]
            ):
                start -= 1
            matches.append(Alignment(start, end, start + diagonal, end + diagonal))
            max_end = end
            if len(matches) >= 3 and _is_redundant(*matches[-3:], min_words):
                del matches[-2]
    return sorted(matches)


def build_collinear_chains(
    matches: Sequence[Alignment], overlap: int
) -> Iterator[list[Alignment]]:
    """Group sorted matches into collinear chains, yielding the highest-scoring chain first.

    The gap cost is linear, so it decomposes into one term per match. A sweep over the target inserts each
    completed match into a Fenwick tree keyed by source position, which finds the best predecessor in logarithmic
    time. Adjacent matches may share ``overlap`` words, which must be less than the shortest match length.
    """
    source_ends = sorted(match.source_end - overlap for match in matches)
    pending = sorted(range(len(matches)), key=lambda index: -matches[index].end)
    tree = MaxFenwickTree(len(matches))
    scores = []
    predecessors = []
    for match in matches:
        while matches[pending[-1]].end - overlap <= match.start:
            completed = matches[index := pending.pop()]
            adjusted_score = scores[index] + GAP_COST * (
                completed.end + completed.source_end
            )
            tree.offer(
                bisect_left(source_ends, completed.source_end - overlap),
                (adjusted_score, index),
            )
        adjusted_score, index = tree.best(bisect_right(source_ends, match.source_start))
        gain = adjusted_score - GAP_COST * (match.start + match.source_start)
        scores.append(match.end - match.start + max(gain, 0))
        predecessors.append(index if gain > 0 else None)
    unused = set(range(len(matches)))
    for index in sorted(unused, key=lambda index: (-scores[index], index)):
        chain = []
        while index in unused:
            unused.remove(index)
            chain.append(matches[index])
            index = predecessors[index]
        if chain:
            yield chain[::-1]


def _iter_wavefronts(target: Words, source: Words) -> Iterator[tuple[int, int]]:
    """Yield the length and diagonal of the longest prefix alignment for 0, 1, 2, ... edits; ties go to the diagonal nearest 0."""
    target_len, source_len = len(target), len(source)
    # Furthest target offset reached on each diagonal. Negative diagonals index from the end of the list.
    wavefront = [-1] * (target_len + source_len + 2)
    for edits in count():
        max_aligned, best_diagonal, below = -1, 0, 0
        for diagonal in range(max(-edits, -target_len), min(edits, source_len) + 1):
            limit = (
                source_len - diagonal
                if source_len - diagonal < target_len
                else target_len
            )
            current = wavefront[diagonal]
            above = wavefront[diagonal + 1]
            pos = current + 1 if current > above else above + 1
            if pos < below:
                pos = below
            if pos > limit:
                pos = limit
            while pos < limit and target[pos] == source[pos + diagonal]:
                pos += 1
            below, wavefront[diagonal] = current, pos
            aligned = pos + diagonal if diagonal < 0 else pos
            if (
                aligned > max_aligned
                or aligned == max_aligned
                and abs(diagonal) <= abs(best_diagonal)
            ):
                max_aligned, best_diagonal = aligned, diagonal
        yield max_aligned, best_diagonal


def _iter_myers_columns(target: Words, source: Words) -> Iterator[tuple[int, int, int]]:
    """Run Myers' bit-vector algorithm, yielding each source word's match mask and positive and negative vertical deltas."""
    match_masks: dict[int, int] = {}
    for pos, word in enumerate(target):
        match_masks[word] = match_masks.get(word, 0) | 1 << pos
    vp = column_mask = (1 << len(target)) - 1
    vn = 0
    for word in source:
        match_mask = match_masks.get(word, 0)
        xv = match_mask | vn
        d0 = ((xv & vp) + vp ^ vp) | xv
        hp = (vn | ~(d0 | vp)) << 1 | 1
        vp = ((d0 & vp) << 1 | ~(d0 | hp)) & column_mask
        vn = hp & d0 & column_mask
        yield match_mask, vp, vn


def edit_distance(target: Words, source: Words) -> int:
    for _, vp, vn in deque(_iter_myers_columns(target, source), maxlen=1):
        return len(source) + vp.bit_count() - vn.bit_count()
    return len(target)


def _leading_ngrams(words: Words) -> set[tuple[int, ...]]:
    """Return the leading n-grams that could offset an edit penalty before the X-drop cutoff."""
    return set(zip(*(words[offset:_X_DROP] for offset in range(_EDIT_PENALTY))))


def _find_best_extension(target: Words, source: Words) -> tuple[int, int, int]:
    """Return the target length, source length and edit count of the best-scoring prefix alignment."""
    if _leading_ngrams(target).isdisjoint(_leading_ngrams(source)):
        return 0, 0, 0
    best_score, best = 0, (0, 0, 0)
    for edits, (aligned, diagonal) in enumerate(_iter_wavefronts(target, source)):
        score = aligned - _EDIT_PENALTY * edits
        if score > best_score:
            best_score = score
            best = (aligned - min(diagonal, 0), aligned + max(diagonal, 0), edits)
        if score < best_score - _X_DROP or aligned == min(len(target), len(source)):
            return best


def _align_chain(
    target: Words, source: Words, chain: list[Alignment], min_similarity: float
) -> Iterator[Alignment]:
    """Align a chain's gaps and extend its ends. Chains below ``min_similarity`` are split at the gap with the most edits."""
    gap_edits = []
    for left, right in pairwise(chain):
        overlap = max(0, left.end - right.start, left.source_end - right.source_start)
        gap_edits.append(
            edit_distance(
                target[left.end : right.start + overlap],
                source[left.source_end : right.source_start + overlap],
            )
        )
    subchains = [(0, len(chain) - 1)]
    while subchains:
        first, last = subchains.pop()
        head, tail = chain[first], chain[last]
        core = Alignment(
            head.start,
            tail.end,
            head.source_start,
            tail.source_end,
            sum(gap_edits[first:last]),
        )
        if core.similarity < min_similarity:
            worst_gap = max(range(first, last), key=gap_edits.__getitem__)
            subchains += [(first, worst_gap), (worst_gap + 1, last)]
            continue
        left_len, source_left_len, left_edits = _find_best_extension(
            target[: core.start][::-1], source[: core.source_start][::-1]
        )
        right_len, source_right_len, right_edits = _find_best_extension(
            target[core.end :], source[core.source_end :]
        )
        edits = left_edits + core.edits + right_edits
        extended = Alignment(
            core.start - left_len,
            core.end + right_len,
            core.source_start - source_left_len,
            core.source_end + source_right_len,
            edits,
        )
        yield extended if extended.similarity >= min_similarity else core


def _find_alignment_endpoints(
    target: Words, source: Words, max_edits: int
) -> np.ndarray:
    """Return target lengths, source lengths and edit counts of prefix alignments that are empty or end on a match."""
    endpoints = [(0, 0, 0)]
    band = (2 << 2 * max_edits) - 1
    for source_len, (match_mask, vp, vn) in enumerate(
        _iter_myers_columns(target, source), 1
    ):
        match_mask &= band << source_len >> max_edits + 1
        while match_mask:
            target_len = match_mask.bit_length()
            prefix_mask = (1 << target_len) - 1
            match_mask &= prefix_mask >> 1
            if (
                edits := source_len
                + (vp & prefix_mask).bit_count()
                - (vn & prefix_mask).bit_count()
            ) <= max_edits:
                endpoints.append((target_len, source_len, edits))
    return np.array(endpoints).T


def _find_passage_around(
    target: Words,
    source: Words,
    match: Alignment,
    min_words: int,
    min_similarity: float,
) -> Alignment | None:
    """Find the best passage within ``2 * min_words`` of a match; any longer passage has a half at least as similar."""
    radius = 2 * min_words
    spans = (
        (target, match.start, match.end),
        (source, match.source_start, match.source_end),
    )
    length = match.end - match.start
    max_edits = math.ceil((radius + length) * (1 - min_similarity))
    left_ends = _find_alignment_endpoints(
        *(words[max(start - radius, 0) : start][::-1] for words, start, _ in spans),
        max_edits,
    )
    right_ends = _find_alignment_endpoints(
        *(words[end : end + radius] for words, _, end in spans), max_edits
    )
    added, source_added, edits = left_ends[:, :, None] + right_ends[:, None, :]
    is_valid = (length + added >= min_words) & (
        1 - edits / (length + np.maximum(added, source_added)) >= min_similarity
    )
    is_valid &= edits <= _UNRELATED_THRESHOLD * np.maximum(added, source_added)
    if not is_valid.any():
        return None
    scores = np.where(
        is_valid, np.minimum(added, source_added) - _EDIT_PENALTY * edits, -np.inf
    )
    left, right = np.unravel_index(scores.argmax(), scores.shape)
    deltas = (
        -left_ends[0, left],
        right_ends[0, right],
        -left_ends[1, left],
        right_ends[1, right],
        edits[left, right],
    )
    return Alignment(*np.add(match, deltas).tolist())


def align_passages(
    target: Words,
    source: Words,
    seeds: Iterable[tuple[int, int]],
    seed_words: int,
    min_words: int,
    min_similarity: float,
) -> list[Alignment]:
    """Extend seeds into alignments of at least ``min_words`` target words, none contained in another."""
    matches = [
        match
        for match in find_exact_matches(target, source, seeds, min_words)
        if match.end - match.start >= seed_words
    ]
    passages, covered = [], bytearray(len(target))
    for chain in build_collinear_chains(matches, seed_words - 1):
        if 0 not in covered[chain[0].start : chain[-1].end]:
            continue
        for passage in _align_chain(target, source, chain, min_similarity):
            if (
                passage.end - passage.start >= min_words
                and 0 in covered[passage.start : passage.end]
            ):
                covered[passage.start : passage.end] = b"\1" * (
                    passage.end - passage.start
                )
                passages.append(passage)
    # Chaining stops where edits are dense and can narrowly miss a valid passage, so retry around uncovered matches.
    for match in matches:
        if 0 not in covered[match.start : match.end]:
            continue
        if extended := _find_passage_around(
            target, source, match, min_words, min_similarity
        ):
            covered[extended.start : extended.end] = b"\1" * (
                extended.end - extended.start
            )
            passages = [
                *(
                    other
                    for other in passages
                    if other.start < extended.start or other.end > extended.end
                ),
                extended,
            ]
    return passages

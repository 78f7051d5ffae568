"""Detect credentials in text, using regex patterns for known formats and entropy for all others."""

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame

from topupflow.llm import arrays
from topupflow.llm.tasks import apply_arrow_function

Span = tuple[str, int, int]


@dataclass(frozen=True)
class SecretPattern:
    """A regex rule for a known secret format.

    The full match is reported if its last capture group (or the match itself, if there are no groups)
    has at least ``min_length`` characters.
    """

    kind: str
    pattern: str
    min_length: int
    hint: str
    """An RE2 prefilter that must match any text containing this kind of secret."""

    def spans(self, text: str) -> Iterator[Span]:
        for match in re.finditer(self.pattern, text, re.ASCII):
            if len(match[match.re.groups] or "") >= self.min_length:
                yield self.kind, *match.span()


@dataclass(frozen=True)
class CharacterClass:
    """A character set and its entropy threshold.

    A string of these ``characters`` is high-entropy if any ``window`` of it has at least ``min_bits`` per character.
    """

    name: str
    characters: str
    window: int
    min_bits: float

    @property
    def run(self) -> str:
        return f"[{self.characters}]{{{self.window},}}"


_ASSIGNMENT_REGEX = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
SECRET_PATTERNS = (
    SecretPattern("assign", _ASSIGNMENT_REGEX, 8, hint=_ASSIGNMENT_REGEX),
    SecretPattern("access", "AKIA[A-Z0-9]+", 16, hint="AKIA"),
    SecretPattern("hex", "[0-9a-f]+", 32, hint="[0-9a-f]{32}"),
)

# Ordered from narrowest to widest. Random 20-character strings average 3.4, 3.8 and 4.0 bits per character.
CHARACTER_CLASSES = (
    CharacterClass("hex", "0-9A-Fa-f", 20, 3.0),
    CharacterClass("base32", "A-Z2-7", 20, 3.5),
    CharacterClass("base64", "A-Za-z0-9+/_-", 20, 3.8),
)

ALLOW_LIST = (
    r"(?i)[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}",  # UUIDs
    r"^sha(1|256|384|512)-",  # integrity digests
    r"(?i)example|placeholder|changeme|dummy",  # documentation placeholders
    r"(?i)abcdefgh|01234567",  # sequential characters
    r"^[/_-]*(([A-Z]?[a-z]++|[A-Z]++|[0-9]++)[0-9]*+([/_-]++|$))++$",  # paths, slugs and snake_case names
    r"^([A-Za-z][a-z]{2,}+[0-9]{0,4}+)++$",  # camelCase names
)


def max_window_entropy(text: str, window_size: int) -> float:
    """Return the maximum Shannon entropy, in bits per character, over sliding windows of ``window_size``.

    A window's entropy is ``log2(w) - sum(c * log2(c)) / w`` over its character counts. Each step updates two counts.
    """
    entropy_terms = [count * math.log2(count or 1) for count in range(window_size + 1)]
    counts = Counter(text[:window_size])
    min_total = total = sum(entropy_terms[count] for count in counts.values())
    for outgoing, incoming in zip(text, text[window_size:]):
        for character, delta in ((outgoing, -1), (incoming, 1)):
            total += (
                entropy_terms[counts[character] + delta]
                - entropy_terms[counts[character]]
            )
            counts[character] += delta
        min_total = min(min_total, total)
    return math.log2(window_size) - min_total / window_size


def _has_mixed_characters(token: str) -> bool:
    """Return whether a token mixes letters and digits, or is at least a third uppercase and a third lowercase."""
    num_digits, num_upper, num_lower = (
        sum(map(predicate, token))
        for predicate in (str.isdigit, str.isupper, str.islower)
    )
    return bool(num_digits and num_upper + num_lower) or 3 * min(
        num_upper, num_lower
    ) >= len(token)


def _find_high_entropy_spans(
    candidate: re.Match, char_classes: Sequence[CharacterClass]
) -> Iterator[Span]:
    """Yield a candidate's high-entropy spans for each character class, excluding plain words and numbers."""
    for char_class in char_classes:
        for match in re.compile(char_class.run).finditer(
            candidate.string, *candidate.span()
        ):
            if (
                _has_mixed_characters(match[0])
                and max_window_entropy(match[0], char_class.window)
                >= char_class.min_bits
            ):
                yield f"entropy_{char_class.name}", *match.span()


def _add_high_entropy_spans(
    text: str,
    spans: list[Span],
    candidate_regex: str,
    char_classes: Sequence[CharacterClass],
    allow_list: Sequence[str],
) -> None:
    covered = bytearray(len(text))
    for _, start, end in spans:
        covered[start:end] = b"\1" * (end - start)
    for candidate in re.finditer(candidate_regex, text):
        entropy_spans = list(_find_high_entropy_spans(candidate, char_classes))
        if entropy_spans and not any(
            re.search(allow_pattern, candidate[0]) for allow_pattern in allow_list
        ):
            for kind, start, end in entropy_spans:
                if 0 in covered[start:end]:
                    covered[start:end] = b"\1" * (end - start)
                    spans.append((kind, start, end))


def find_secrets(
    docs: DataFrame,
    patterns: Sequence[SecretPattern] = SECRET_PATTERNS,
    char_classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Add ``secrets``: each secret's ``kind``, ``start`` and ``end`` (zero-based code points, end exclusive).

    Every match of ``patterns`` is reported, and matches of different patterns may overlap. High-entropy
    spans in each candidate (a long run of characters from ``char_classes``) are added as ``entropy_<class>``,
    unless the candidate matches ``allow_list`` or earlier spans already cover the span.

    Spans are sorted by start, with ties in pattern order and then class order. Null and empty texts have
    no spans. Duplicate rows each get a result, and empty input produces empty output. No shuffle is required.
    """
    if not char_classes:
        raise ValueError("at least one character class is needed")
    any_class_regex = "|".join(
        f"[{char_class.characters}]" for char_class in char_classes
    )
    candidate_regex = f"(?:{any_class_regex}){{{min(char_class.window for char_class in char_classes)},}}"

    def scan_batch(texts: pa.Array) -> list[list[list[Span]]]:
        prefilter_masks = [
            arrays.contains(texts, regex)
            for regex in (candidate_regex, *(pattern.hint for pattern in patterns))
        ]
        spans_per_text = []
        for text, has_candidate, *prefilter_flags in zip(
            arrays.to_string_list(texts), *prefilter_masks
        ):
            spans = [
                span
                for pattern, may_match in zip(patterns, prefilter_flags)
                if may_match
                for span in pattern.spans(text)
            ]
            if has_candidate:
                _add_high_entropy_spans(
                    text, spans, candidate_regex, char_classes, allow_list
                )
            spans_per_text.append(sorted(spans, key=lambda span: span[1]))
        return [spans_per_text]

    return apply_arrow_function(
        docs,
        scan_batch,
        ["text"],
        "secrets array<struct<kind: string, start: int, end: int>>",
    )

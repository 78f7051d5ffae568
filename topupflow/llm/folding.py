"""Text normalization: lowercase the selected Unicode categories and collapse runs of other characters to one space."""

import unicodedata
from functools import cache

import numpy as np

from topupflow.llm import arrays

# Major Unicode categories to keep: letters (L), marks (M) and numbers (N).
LETTERS, LETTERS_AND_DIGITS = "LM", "LMN"

_SPACE = ord(" ")
# There are no letters or digits beyond the first four Unicode planes.
_LETTER_PLANES_END = 0x40000


@cache
def _build_folding_table(kept: str) -> np.ndarray:
    characters = map(chr, range(_LETTER_PLANES_END))
    return arrays.to_code_points(
        "".join(
            c.lower()[0] if unicodedata.category(c)[0] in kept else " "
            for c in characters
        )
    )


def fold_code_points(text: str, kept: str) -> np.ndarray:
    """Map each code point to lowercase if its Unicode category is in ``kept``, otherwise to a space."""
    return _build_folding_table(kept).take(arrays.to_code_points(text), mode="clip")


def collapsed_space_indices(code_points: np.ndarray) -> np.ndarray:
    """Return the indices of the characters that remain after collapsing consecutive spaces."""
    is_space = code_points == _SPACE
    return np.flatnonzero(~(is_space & np.concatenate([[False], is_space])[:-1]))


def normalize_text(text: str, kept: str) -> str:
    code_points = fold_code_points(text, kept)
    return (
        code_points[collapsed_space_indices(code_points)].tobytes().decode("utf-32-le")
    )

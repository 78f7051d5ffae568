"""Tests for secret scanning. All credentials are fake."""

import math
import random
import re
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import (
    clutter_is_intact,
    create_documents_df,
    generate_text,
    add_conflicting_columns,
)
from topupflow.llm.secret_scan import ALLOW_LIST, find_secrets, max_window_entropy

RANDOM_TOKEN = "q7Zk2VxR9mTb4LwN8cYh3JsD"
HEX_TOKEN = "9f86d081884c7d659a2feaa0c55ad015"


def run_secret_scan(spark, texts, **scan_options):
    scanned_rows = find_secrets(
        create_documents_df(spark, enumerate(texts)), **scan_options
    ).collect()
    return [list(map(tuple, row.secrets)) for row in sorted(scanned_rows)]


def plain_spans(text):
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *match.span())
        for match in re.finditer(assignment_pattern, text)
        if len(match[2]) >= 8
    ]
    spans += [
        ("access", *match.span()) for match in re.finditer("AKIA[A-Z0-9]{12,}", text)
    ]
    spans += [("hex", *match.span()) for match in re.finditer("[0-9a-f]{32,}", text)]
    return sorted(spans, key=lambda span: span[1])


@given(st.text("abcdef", min_size=8, max_size=60), st.integers(1, 8))
def test_sliding_window_entropy_matches_brute_force(text, window_size):
    window_counts = (
        Counter(text[start : start + window_size]).values()
        for start in range(len(text) - window_size + 1)
    )
    expected = max(
        -sum(count / window_size * math.log2(count / window_size) for count in counts)
        for counts in window_counts
    )
    assert max_window_entropy(text, window_size) == pytest.approx(expected, abs=1e-9)


def test_detects_known_patterns(spark):
    texts = [
        f'😀 Token\': "{HEX_TOKEN}"',
        "password=1234567 API_KEY = abcdefgh",
        "ſecret=abcdefgh",
        "AKIA" + "B" * 12,
        HEX_TOKEN[:19],
    ]
    assert run_secret_scan(spark, texts) == [
        [("assign", 2, 43), ("hex", 11, 43)],
        [("assign", 17, 35)],
        [],
        [("access", 0, 16)],
        [],
    ]


def test_known_patterns_match_reference_on_random_input(spark):
    rng = random.Random(0)
    parts = [
        "token",
        "PASSWD",
        "apikey",
        "toKen",
        "=",
        ": ",
        '"',
        "'",
        " ",
        "AKIA",
        "ABCDEFGH",
        HEX_TOKEN[:16],
        "é",
        "\n",
    ]
    texts = ["".join(rng.choices(parts, k=40)) for _ in range(500)]
    pattern_spans = [
        [span for span in spans if not span[0].startswith("entropy")]
        for spans in run_secret_scan(spark, texts)
    ]
    assert (
        pattern_spans == list(map(plain_spans, texts))
        and sum(map(len, pattern_spans)) > 100
    )


def test_detects_high_entropy_strings_in_each_charset(spark):
    texts = [
        f"key {RANDOM_TOKEN}.",
        HEX_TOKEN.upper(),
        "JBSWY3DPEHPK3PXQ7MZRT2VN",
        "z" * 500 + RANDOM_TOKEN,
    ]
    expected = [
        ("entropy_base64", 4, 28),
        ("entropy_hex", 0, 32),
        ("entropy_base32", 0, 24),
        ("entropy_base64", 0, 524),
    ]
    assert run_secret_scan(spark, texts) == [[span] for span in expected]


def test_detects_high_entropy_string_without_digits(spark):
    assert run_secret_scan(
        spark, ["qZkVxRmTbLwNcYhJsDfGpA", "QuickBrownFoxJumpsOverLazyDog"]
    ) == [[("entropy_base64", 0, 22)], []]


def test_ignores_words_numbers_and_allow_listed_strings(spark):
    texts = [
        "Donaudampfschifffahrtsgesellschaftskapitaen 31415926535897932384626433 "
        + "a1" * 15,
        "0f1e2d3c-7b5a-4698-8a1c-2e3f5b7d9c60",
        "src/main2/python/utf8_quickly/jobs-2024",
        "parseWithQuickJumpingFox2024",
        f"sha256-{RANDOM_TOKEN} {RANDOM_TOKEN}EXAMPLE",
    ]
    assert run_secret_scan(spark, texts) == [[]] * 5
    assert all(run_secret_scan(spark, texts, allow_list=[])[1:])


def test_allow_list_does_not_suppress_known_patterns(spark):
    assert run_secret_scan(
        spark,
        [RANDOM_TOKEN, f"secret={RANDOM_TOKEN}"],
        allow_list=[*ALLOW_LIST, RANDOM_TOKEN],
    ) == [[], [("assign", 0, 31)]]


def test_handles_edge_case_rows(spark):
    long_text = f"{generate_text('long', 200_000)} {HEX_TOKEN}"
    rows = [(1, None), (2, ""), (None, HEX_TOKEN), (None, HEX_TOKEN), (3, long_text)]
    scanned_rows = find_secrets(
        add_conflicting_columns(create_documents_df(spark, rows), "secrets")
    ).collect()
    expected_spans = [
        [],
        [],
        [("hex", 0, 32)],
        [("hex", 0, 32)],
        [("hex", len(long_text) - 32, len(long_text))],
    ]
    assert [list(map(tuple, row.secrets)) for row in scanned_rows] == expected_spans
    assert (
        all(map(clutter_is_intact, scanned_rows)) and run_secret_scan(spark, []) == []
    )

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    clutter_is_intact,
    create_documents_df,
    reference_edit_distances,
    generate_text,
    add_conflicting_columns,
)
from tests.support import assert_rows_equal
from topupflow.llm import arrays, qgrams
from topupflow.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    split_overlapping_passages,
)
from topupflow.llm.qgrams import QGramIndex
from topupflow.operators.reuse import create_local_dataframe

BENCHMARK_ITEM = generate_text("item", 30)[:119] + "x"


def create_benchmark_df(spark, rows):
    return create_local_dataframe(spark, rows, "item_id bigint, text string")


def to_padded_code_points(text):
    return arrays.to_code_points(text.center(len(text) + 40, "\0"))


def add_typos(text, num_typos):
    """Substitute characters at evenly spaced positions, to break as many q-grams as possible."""
    positions = {(2 * i + 1) * len(text) // (2 * num_typos) for i in range(num_typos)}
    return "".join(
        "z" if position in positions else character
        for position, character in enumerate(text)
    )


@settings(max_examples=150, deadline=None)
@given(
    st.randoms(use_true_random=True),
    st.sampled_from(["ab", "abcd"]),
    st.sampled_from([(3, 0.2), (4, 0.15), (8, 0.1)]),
)
def test_qgram_filter_has_no_false_negatives(rng, alphabet, index_params):
    patterns = ["".join(rng.choices(alphabet, k=rng.randint(8, 50))) for _ in range(4)]
    mutated = list(patterns[0])
    for _ in range(rng.randint(0, 7)):
        position = rng.randrange(len(mutated))
        mutated[position : position + rng.randint(0, 1)] = rng.choices(
            alphabet, k=rng.randint(0, 1)
        )
    text = "".join(
        [
            *rng.choices(alphabet, k=rng.randint(0, 40)),
            *mutated,
            *rng.choices(alphabet, k=rng.randint(0, 40)),
        ]
    )
    index = QGramIndex(patterns, *index_params)
    matches = index.occurrences(to_padded_code_points(text))
    for pattern_id, pattern in enumerate(patterns):
        min_edits = min(reference_edit_distances(pattern, text, anywhere=True))
        assert min(matches[matches[:, 0] == pattern_id, 3], default=None) == (
            min_edits if min_edits <= index.budgets[pattern_id] else None
        )
    for pattern_id, start, end, edits in matches:
        assert (
            reference_edit_distances(
                patterns[pattern_id], text[max(start - 20, 0) : end - 20]
            )[-1]
            <= edits
        )


def test_unrelated_text_has_no_alignment_candidates():
    index = QGramIndex([generate_text(seed, 20)[:120] for seed in range(50)], 8, 0.1)
    assert (
        len(
            index.passing_bands(
                to_padded_code_points(generate_text("unrelated", 20_000))
            )[0]
        )
        == 0
    )


def test_batched_hit_counting_matches_unbatched(monkeypatch):
    index = QGramIndex([BENCHMARK_ITEM], 8, 0.1)
    text = to_padded_code_points(" ".join([add_typos(BENCHMARK_ITEM, 11)] * 30))
    unbatched = index.occurrences(text)
    monkeypatch.setattr(qgrams, "_HITS_AT_ONCE", 7)
    assert len(unbatched) >= 30 and np.array_equal(index.occurrences(text), unbatched)


@given(st.text(min_size=1, max_size=300), st.integers(8, 60))
def test_even_indexed_passages_reconstruct_text(text, size):
    passages = split_overlapping_passages(text, size)
    assert "".join(passages[::2]) == text and max(map(len, passages)) <= size


def test_detects_contamination_only_within_max_edit_distance(spark):
    long_item = generate_text("long item", 100)
    rows = [
        (1, f"Ünï 😀 {BENCHMARK_ITEM}. More."),
        (2, BENCHMARK_ITEM.upper().replace(" ", " |\n")),
        (3, add_typos(BENCHMARK_ITEM, 12)),
        (4, add_typos(BENCHMARK_ITEM, 13)),
        (5, f"{generate_text(5, 40)} {BENCHMARK_ITEM[:60]}"),
        (6, f"{BENCHMARK_ITEM[60:]} {generate_text(6, 40)}"),
        (7, long_item[200:450]),
    ]
    benchmark_df = create_benchmark_df(spark, [(10, BENCHMARK_ITEM), (11, long_item)])
    matches = sorted(
        find_contamination(
            create_documents_df(spark, rows).coalesce(1), benchmark_df
        ).collect()
    )
    assert [(row.doc_id, row.item_id, row.edits) for row in matches] == [
        (1, 10, 0),
        (2, 10, 0),
        (3, 10, 12),
        (7, 11, 0),
    ]
    assert rows[0][1][matches[0].start : matches[0].end] == BENCHMARK_ITEM


def test_detects_80_character_excerpts_at_every_offset(spark):
    items = [
        (size, generate_text(size, 100).replace(" ", "")[:size])
        for size in (120, 161, 450)
    ]
    excerpts = [
        (item_id, text[offset : offset + 80])
        for item_id, text in items
        for offset in range(len(text) - 79)
    ]
    rows = [
        (doc_id, f"Zz: {excerpt} zz") for doc_id, (_, excerpt) in enumerate(excerpts)
    ]
    too_short = [(-1, items[2][1][100:179]), (-2, items[2][1][179:258])]
    matches_df = find_contamination(
        create_documents_df(spark, rows + too_short),
        create_benchmark_df(spark, items),
        block_passages=5,
    )
    expected = [(doc_id, item_id) for doc_id, (item_id, _) in enumerate(excerpts)]
    assert_rows_equal(
        matches_df.filter("start <= 4 AND end >= 84").select("doc_id", "item_id"),
        expected,
    )
    assert matches_df.count() == len(expected)


def test_matches_are_independent_of_benchmark_block_size(spark):
    rng = random.Random(0)
    items = [
        (item_id, generate_text(item_id, rng.randint(10, 50))) for item_id in range(6)
    ]
    docs = create_documents_df(
        spark,
        [
            (item_id, f"{generate_text(-item_id - 1, 20)} {text}")
            for item_id, text in items
        ],
    )
    single_block, multi_block = (
        sorted(
            find_contamination(
                docs, create_benchmark_df(spark, items), block_passages=n
            ).collect()
        )
        for n in (99, 8)
    )
    assert [row[:2] for row in single_block] == [
        (item_id, item_id) for item_id in range(6)
    ] and multi_block == single_block


def test_finds_and_drops_contamination_in_edge_case_rows(spark):
    clean_rows = [
        (None, "harmless"),
        (1, None),
        (2, ""),
        (3, "Yes."),
        (4, "same id, other text"),
    ]
    contaminated_rows = [
        (None, BENCHMARK_ITEM),
        (4, BENCHMARK_ITEM),
        (4, BENCHMARK_ITEM),
        (5, f"{generate_text(5, 200_000)} {BENCHMARK_ITEM}"),
    ]
    docs = add_conflicting_columns(
        create_documents_df(spark, clean_rows + contaminated_rows),
        "item_id",
        "start",
        "quotes",
    )
    benchmark_df = add_conflicting_columns(
        create_benchmark_df(
            spark,
            [
                (1, BENCHMARK_ITEM),
                (1, BENCHMARK_ITEM),
                (None, BENCHMARK_ITEM),
                (2, None),
                (3, "Yes."),
            ],
        ),
        "doc_id",
        "passages",
    )
    matches_df = find_contamination(docs, benchmark_df).cache()
    expected = [
        (doc_id, item_id, 1) for doc_id in (None, 4, 5) for item_id in (None, 1)
    ]
    assert_rows_equal(matches_df.select("doc_id", "item_id", "passages"), expected)
    decontaminated_rows = drop_contaminated(docs, matches_df).collect()
    assert sorted(
        ((row.doc_id, row.text) for row in decontaminated_rows), key=repr
    ) == sorted(clean_rows, key=repr)
    assert all(map(clutter_is_intact, decontaminated_rows))


@pytest.mark.parametrize(
    "docs, items", [([], [(1, BENCHMARK_ITEM)]), ([(1, BENCHMARK_ITEM)], [])]
)
def test_empty_corpus_or_benchmark_returns_no_matches(spark, docs, items):
    assert (
        find_contamination(
            create_documents_df(spark, docs), create_benchmark_df(spark, items)
        ).collect()
        == []
    )

import random

import pytest
import regex
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import (
    clutter_is_intact,
    create_documents_df,
    generate_text,
    add_conflicting_columns,
    generate_words,
)
from topupflow.llm.components import find_component_roots
from topupflow.llm.simhash import (
    build_block_masks,
    deduplicate_by_group,
    find_near_duplicate_groups,
    with_fingerprints,
)
from topupflow.operators.reuse import create_local_dataframe, materialize


def plain_fingerprint(text):
    lowercased = regex.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    tokens = regex.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = (
        [tokens[i : i + 3] for i in range(max(len(tokens) - 2, 1))] if tokens else []
    )
    hashes = [xxhash.xxh64_intdigest(" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_components(fingerprints):
    """Map each ID to the smallest ID in its connected component, using all-pairs comparison."""
    components = {}
    for root in sorted(fingerprints):
        queue = [] if root in components else [root]
        components.setdefault(root, root)
        for node in queue:
            neighbors = [
                other
                for other in fingerprints
                if other not in components
                and (fingerprints[other] ^ fingerprints[node]).bit_count() <= 3
            ]
            components.update(dict.fromkeys(neighbors, root))
            queue += neighbors
    return components


def test_fingerprints_match_reference_implementation(spark):
    texts = [
        None,
        "",
        " \t\n",
        "One",
        "one  TWO",
        "a b c",
        "a b c d",
        "Ä ä\xa0b\x1cc\x0bd\re",
        "x y " * 400,
        generate_text(1, 300),
    ]
    actual = with_fingerprints(create_documents_df(spark, enumerate(texts))).collect()
    assert [row.fingerprint % 2**64 for row in actual] == list(
        map(plain_fingerprint, texts)
    )


@given(
    st.integers(-(2**63), 2**63 - 1),
    st.sets(st.integers(0, 63), max_size=3),
    st.integers(4, 7),
)
def test_at_least_one_mask_excludes_any_three_flipped_bits(
    bits, flipped_bits, num_blocks
):
    masks = build_block_masks(bits, num_blocks, 3)
    assert any(not mask & sum(1 << bit for bit in flipped_bits) for mask in masks)
    assert all(-(2**63) <= mask < 2**63 and not mask & ~bits for mask in masks)


@pytest.mark.parametrize("bucket_size", [4096, 48])
def test_groups_match_brute_force_with_and_without_bucket_splitting(spark, bucket_size):
    rng, rows = random.Random(0), []
    for doc_id in range(900):
        words = generate_words(rng.choice([0, 0, 1, doc_id]), 300)
        for _ in range(rng.randint(0, 4)):
            words[rng.randrange(300)] = str(rng.random())
        rows.append((doc_id, " ".join(words)))
    groups = find_near_duplicate_groups(
        create_documents_df(spark, rows), bucket_size=bucket_size
    ).collect()
    expected = reference_components(
        {row.doc_id: row.fingerprint % 2**64 for row in groups}
    )
    assert {row.doc_id: row.component_id for row in groups} == expected
    assert len(set(expected.values())) < len({row.fingerprint for row in groups}) - 100


def test_path_and_star_graphs_each_form_one_component(spark):
    path = random.Random(0).sample(range(40), 40)
    edges = [(max(pair), min(pair)) for pair in zip(path, path[1:])] + [
        (leaf, 101) for leaf in range(102, 900)
    ]
    roots_df = find_component_roots(
        create_local_dataframe(
            spark, [*edges, (899, 100)], "node bigint, parent bigint"
        )
    )
    assert dict(roots_df.collect()) == dict.fromkeys(range(1, 40), 0) | dict.fromkeys(
        range(101, 900), 100
    )


def test_grouping_and_deduplication_handle_null_duplicate_and_long_rows(spark):
    text_a = generate_text(1, 50)
    text_b = generate_text(2, 50)
    text_c = generate_text(3, 50)
    long_text = generate_text("long", 200_000)
    rows = [
        (9, None),
        (8, ""),
        (None, text_a),
        (7, text_a),
        (7, text_a),
        (7, text_b),
        (None, text_c),
        (5, long_text),
        (4, long_text + " end"),
    ]
    docs_df = add_conflicting_columns(
        create_documents_df(spark, rows), "fingerprint", "component_id"
    )
    groups_df = find_near_duplicate_groups(docs_df).cache()
    expected = [
        (9, 8),
        (8, 8),
        (None, 7),
        (7, 7),
        (7, 7),
        (7, 7),
        (None, None),
        (5, 4),
        (4, 4),
    ]
    assert sorted(
        ((row.doc_id, row.component_id) for row in groups_df.collect()), key=repr
    ) == sorted(expected, key=repr)
    deduplicated_rows = deduplicate_by_group(docs_df, groups_df).collect()
    assert sorted(
        ((row.doc_id, row.text) for row in deduplicated_rows), key=repr
    ) == sorted((rows[i] for i in (1, 3, 5, 6, 8)), key=repr)
    assert all(
        clutter_is_intact(row) and row.fingerprint == "mine"
        for row in deduplicated_rows
    )


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(create_documents_df(spark, [])).collect() == []


def test_deduplication_shuffles_documents_only_once(spark):
    docs_df = materialize(create_documents_df(spark, [(1, "some text")]))
    groups_df = materialize(
        docs_df.selectExpr("doc_id", "xxhash64(text) AS text_hash", "true AS is_first")
    )
    plan = (
        deduplicate_by_group(docs_df, groups_df.hint("merge"))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert plan.count("Exchange hashpartitioning") == 2 and "cast(" not in plan

import os

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    clutter_is_intact,
    create_documents_df,
    generate_text,
    add_conflicting_columns,
)
from topupflow.llm.merges import mix64
from topupflow.llm.pieces import DEFAULT_MODEL, PieceModel, decode_pieces, encode_pieces
from topupflow.operators.reuse import create_local_dataframe

fragments = st.sampled_from(
    [
        "the",
        "inter",
        "national",
        "a",
        "aaaaaaaaa",
        " ",
        "    ",
        "\n",
        "é",
        "漢",
        "😀",
        "<s>",
        "\0",
    ]
)
texts = st.lists(
    st.lists(fragments | st.text(max_size=3), max_size=25).map("".join),
    min_size=1,
    max_size=4,
)


@pytest.fixture(scope="module")
def model():
    return PieceModel()


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )


def encode(model, strings, dropout):
    return model.encode(strings, np.arange(len(strings), dtype=np.uint64), dropout)


def reference_encode(processor, text, key, dropout):
    """Encode with naive BPE dropout, recomputing the merge candidates for the whole text at every step."""
    symbols = list(enumerate(f" {text}".replace(" ", "▁"), 1)) if text else []

    def is_merge_dropped(position, piece_id):
        return (
            mix64((mix64(key) + position) * 0x9E3779B97F4A7C15 % 2**64 ^ piece_id)
            < dropout * 2**64
        )

    while True:
        pairs = [
            (i, processor.piece_to_id(symbols[i][1] + symbols[i + 1][1]))
            for i in range(len(symbols) - 1)
        ]
        candidates = [
            (-processor.get_score(piece_id), i)
            for i, piece_id in pairs
            if piece_id > 258 and not is_merge_dropped(symbols[i][0], piece_id)
        ]
        if not candidates:
            break
        _, i = min(candidates)
        symbols[i : i + 2] = [(symbols[i][0], symbols[i][1] + symbols[i + 1][1])]
    pieces_per_symbol = (
        (
            [piece]
            if processor.piece_to_id(piece)
            else [f"<0x{byte:02X}>" for byte in piece.encode()]
        )
        for _, piece in symbols
    )
    return [
        processor.piece_to_id(piece) for pieces in pieces_per_symbol for piece in pieces
    ]


@settings(deadline=None)
@given(texts)
def test_encoding_without_dropout_matches_sentencepiece(model, library, strings):
    strings = [text.replace("▁", "") for text in strings]
    assert encode(model, strings, 0).to_pylist() == library.encode(strings)


@settings(deadline=None)
@given(texts, st.sampled_from([0.1, 0.5]))
def test_encoding_with_dropout_matches_reference(model, library, strings, dropout):
    strings = [*(text.replace("▁", "") for text in strings), "internationalisation" * 3]
    expected = [
        reference_encode(library, text, key, dropout)
        for key, text in enumerate(strings)
    ]
    assert encode(model, strings, dropout).to_pylist() == expected


@settings(deadline=None)
@given(texts, st.sampled_from([0, 0.1, 1]))
def test_every_segmentation_decodes_to_original_text(model, library, strings, dropout):
    strings = [*strings, "▁a ▁"]
    ids = encode(model, strings, dropout)
    assert (
        model.decode(ids).to_pylist()
        == strings
        == [library.decode(piece_ids) for piece_ids in ids.to_pylist()]
    )


def test_merges_are_dropped_at_configured_rate(model):
    assert len(encode(model, [" ".join("a" * 20_000)], 0.1)[0]) == pytest.approx(
        22_000, abs=200
    )


def test_ids_depend_on_seed_and_key_but_not_on_partitioning(spark, model):
    docs = create_documents_df(
        spark, [(doc_id, generate_text("same", 100)) for doc_id in range(20)]
    )

    def collect_piece_ids(df, seed):
        return [
            tuple(row.piece_ids)
            for row in sorted(encode_pieces(df, model, seed=seed).collect())
        ]

    assert collect_piece_ids(docs, 1) == collect_piece_ids(docs.repartition(3), 1)
    assert len({*collect_piece_ids(docs, 1), *collect_piece_ids(docs, 2)}) == 40


def test_edge_case_rows_round_trip(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (None, " a "),
        (None, " a "),
        (3, generate_text("long", 100_000)),
        (4, "ab" * 50_000),
    ]
    docs = add_conflicting_columns(
        create_documents_df(spark, rows), "piece_ids", "decoded"
    )
    decoded_rows = decode_pieces(encode_pieces(docs, model), model).collect()
    assert [(row.doc_id, row.decoded) for row in decoded_rows] == rows
    assert [row.piece_ids for row in decoded_rows[:3]] == [
        None,
        [],
        decoded_rows[3].piece_ids,
    ]
    assert (
        all(map(clutter_is_intact, decoded_rows))
        and encode_pieces(create_documents_df(spark, []), model).collect() == []
    )


def test_decoding_skips_control_and_invalid_ids(spark, model, library):
    ids = [
        1,
        *library.encode("fine"),
        None,
        -5,
        99_999,
        library.piece_to_id("<0xFF>"),
        2,
    ]
    assert (
        decode_pieces(
            create_local_dataframe(spark, [(ids,)], "piece_ids array<int>"), model
        )
        .first()
        .decoded
        == "fine\ufffd"
    )

"""Tests for the corpus pipeline. The documents and the email address are synthetic."""

import pytest

import corpus_pipeline
from tests.llm.corpora import clutter_is_intact, generate_text, add_conflicting_columns
from topupflow.llm.pieces import PieceModel, decode_pieces
from topupflow.llm.plans import SECRET_CONFIG_KEY
from topupflow.operators.reuse import create_local_dataframe
from topupflow.session import unless_set

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
BENCHMARK_ITEM = generate_text("item", 30)


def make_document(doc_id, text, lang="north"):
    return doc_id, text, lang, None, None if text is None else len(text)


CLEAN_DOCS = [
    make_document(doc_id, generate_text(doc_id, 80, lang), lang)
    for doc_id, lang in enumerate(["north", "south"] * 15)
]
EDGE_CASE_DOCS = [
    make_document(100, None),
    make_document(101, ""),
    make_document(102, generate_text("foreign", 80, "east"), None),
    make_document(103, CLEAN_DOCS[0][1].upper()),
    CLEAN_DOCS[1],
    make_document(104, f"{generate_text('quote', 40)} {BENCHMARK_ITEM}"),
    make_document(
        105,
        f"{generate_text('mail', 40)} Mr. Featherstonehaugh, someone@mail.example.com",
    ),
    make_document(None, generate_text("long", 50_000), None),
]


def write_corpus(spark, corpus_dir, rows):
    docs = add_conflicting_columns(
        create_local_dataframe(spark, rows, SCHEMA),
        "score",
        "rejected",
        "fingerprint",
        "replacements",
    )
    docs.write.parquet(str(corpus_dir / "documents.parquet"))
    create_local_dataframe(
        spark, [(1, BENCHMARK_ITEM)], "item_id bigint, text string"
    ).write.parquet(str(corpus_dir / "benchmark.parquet"))
    return str(corpus_dir)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_corpus(
        spark, tmp_path_factory.mktemp("corpus"), CLEAN_DOCS + EDGE_CASE_DOCS
    )


@pytest.mark.parametrize(
    "number, dropped", list(enumerate([[100, 101, 102], [1, 101, 103], [104], [], []]))
)
def test_each_stage_in_isolation_drops_only_expected_rows(
    spark, folder, number, dropped
):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    result_df = corpus_pipeline.STAGES[number][1](spark, docs, folder)
    assert result_df.dtypes == docs.dtypes + [
        ("piece_ids", "array<int>"),
        ("n_pieces", "int"),
    ] * (number == 4)
    rows = result_df.collect()
    assert sorted([*(row.doc_id for row in rows), *dropped], key=repr) == sorted(
        (row[0] for row in CLEAN_DOCS + EDGE_CASE_DOCS), key=repr
    )
    assert all(
        clutter_is_intact(row) and row.score == row.replacements == "mine"
        for row in rows
    )


def test_output_tokens_decode_to_cleaned_texts(spark, folder):
    rows_by_id = {
        row.doc_id: row
        for row in decode_pieces(
            corpus_pipeline.run(spark, folder), PieceModel()
        ).collect()
    }
    assert rows_by_id.keys() == {*range(30), 105, None}
    assert all(
        row.decoded == row.text and row.n_chars == len(row.text)
        for row in rows_by_id.values()
    )
    assert (
        "someone@" not in rows_by_id[105].decoded
        and "Featherstonehaugh" not in rows_by_id[105].decoded
    )


def test_cli_requires_secret_and_accepts_empty_corpus(spark, tmp_path):
    argv = [
        "--data",
        write_corpus(spark, tmp_path, []),
        "--output",
        str(tmp_path / "tokens"),
    ]
    with pytest.raises(SystemExit):
        corpus_pipeline.main(argv)
    with unless_set(spark, {SECRET_CONFIG_KEY: "made up"}):
        corpus_pipeline.main(argv)
    assert spark.read.parquet(str(tmp_path / "tokens")).collect() == []

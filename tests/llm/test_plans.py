import hashlib
import re
import zlib
from collections import Counter

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from topupflow.llm import plans


@pytest.fixture(scope="module")
def sample(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def docs(sample):
    return {
        row["doc_id"]: row
        for row in pq.read_table(f"{sample}/documents.parquet").to_pylist()
    }


def test_shards_are_balanced_with_correct_sizes_and_checksums(spark, sample, docs):
    rows = plans.balanced_shards(spark, sample).collect()
    texts = {doc_id: doc["text"].encode() for doc_id, doc in docs.items()}
    assert {row.doc_id: row[1:3] for row in rows} == {
        doc_id: (len(text) + 1, zlib.crc32(text)) for doc_id, text in texts.items()
    }
    docs_per_shard = Counter(row.shard for row in rows)
    assert (
        sorted(docs_per_shard) == list(range(8))
        and max(docs_per_shard.values()) - min(docs_per_shard.values()) <= 1
    )


def test_reports_all_verbatim_benchmark_items_with_few_extra_matches(
    spark, sample, docs
):
    items = pq.read_table(f"{sample}/benchmark.parquet").to_pylist()
    verbatim = {
        (doc_id, item["item_id"])
        for doc_id, doc in docs.items()
        for item in items
        if item["text"] in doc["text"]
    }
    reported = {row[:2] for row in plans.benchmark_quotes(spark, sample).collect()}
    assert verbatim and verbatim <= reported and len(reported) <= 1.2 * len(verbatim)


def test_identifies_language_of_held_out_documents(spark, sample, docs):
    rows = plans.document_languages(spark, sample).collect()
    held_out = [row for row in rows if row.held_out]
    assert {row.doc_id for row in held_out} == {
        doc_id for doc_id in docs if zlib.crc32(b"%d" % doc_id) % 4 == 2
    }
    assert sum(
        row.lang_pred == docs[row.doc_id]["lang"] for row in held_out
    ) >= 0.98 * len(held_out)
    assert sum(row.rejected for row in rows) <= 0.01 * len(rows)


def test_url_filter_returns_one_verdict_per_page(spark, sample):
    rows = plans.url_verdicts(spark, sample).collect()
    assert sorted(row.page_id for row in rows) == sorted(
        pq.read_table(f"{sample}/pages.parquet")["page_id"].to_pylist()
    )
    assert {row.verdict for row in rows if row.rule is None} == {"allow", "block"}


def test_exact_duplicates_share_hex_fingerprint_and_component(spark, sample, docs):
    rows = plans.near_duplicates(spark, sample).collect()
    assert all(
        re.fullmatch("[0-9a-f]{16}", row.fingerprint) and row.component_id <= row.doc_id
        for row in rows
    )
    assert len({(docs[row.doc_id]["text"], *row[1:]) for row in rows}) == len(
        {doc["text"] for doc in docs.values()}
    )


def test_replaces_emails_and_phones_and_preserves_clean_texts(spark, sample, docs):
    rows = plans.surrogate_texts(spark, sample).collect()
    originals = [
        (row, pii_value)
        for row in rows
        for pii_value in re.findall(r"\S+@\S+|555-\d{4}", docs[row.doc_id]["text"])
    ]
    assert originals and not any(pii_value in row.text for row, pii_value in originals)
    assert all(
        (row.text == docs[row.doc_id]["text"]) == (row.n_replacements == 0)
        for row in rows
    )


def test_secret_digests_and_counts_match_spans(spark, sample):
    rows = plans.leaked_secrets(spark, sample).collect()
    for row in rows:
        pattern_spans = [
            span
            for span in row.spans.split(",")
            if span.startswith(("assign", "access", "hex"))
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(pattern_spans).encode()).hexdigest()
        )
        assert row.n_assign + row.n_access + row.n_hex == len(pattern_spans)
    assert all(sum(row[name] for row in rows) for name in ("n_assign", "n_hex"))


def test_digested_assignment_span_covers_key_and_value(spark, tmp_path):
    # These are fake test credentials.
    texts = [f"é token = '{'ab' * 16}' password=short secret:AKIA{'B' * 12}", None]
    pq.write_table(
        pa.table({"doc_id": [1, 2], "text": texts}), tmp_path / "documents.parquet"
    )
    expected_spans = "assign:2:43,hex:11:43,assign:60:83,access:67:83"
    assert sorted(map(tuple, plans.leaked_secrets(spark, str(tmp_path)).collect())) == [
        (
            1,
            2,
            1,
            1,
            hashlib.sha256(expected_spans.encode()).hexdigest(),
            expected_spans,
        ),
        (2, 0, 0, 0, hashlib.sha256().hexdigest(), ""),
    ]


def test_every_document_decodes_losslessly(spark, sample, docs):
    assert plans.piece_encodings(spark, sample).groupBy(
        "lossless"
    ).count().collect() == [(True, len(docs))]


def test_nearest_embeddings_match_reference_sql(spark, sample):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample}/embeddings.parquet").create_view(
            "embeddings"
        )
        expected = connection.sql(plans.NEAREST_EMBEDDINGS_SQL).fetchall()
    assert sorted(
        map(tuple, plans.nearest_embeddings(spark, sample).collect())
    ) == sorted(expected)

"""Tests for archive consolidation and retention. All records are synthetic."""

from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest

from tests.support import (
    NOON,
    as_text,
    assert_rows_equal,
    make_history_row,
    make_message_row,
    make_notification,
    request,
    write_data_folder,
)
from topupflow.batch import consolidation
from topupflow.batch.consolidation import ConsolidatedArchive
from topupflow.batch.retention import RetainedArchive
from topupflow.sinks.journal import Journal
from topupflow.sources.tables import DataFolder

DAY = timedelta(days=1)
CUTOFF = datetime(2024, 3, 6)


def broken_write(*_, **__):
    raise OSError("storage is down")


def list_day_partitions(archive_dir):
    return sorted(
        (path.parents[1].name, path.name)
        for path in archive_dir.glob("records/snapshots/*/*/day=*")
    )


def with_read_counter(df, accumulator):
    """Return an equivalent DataFrame that increments the accumulator each time a row is read."""

    def count_rows(batches):
        for batch in batches:
            accumulator.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema)


def test_merging_sources_fills_gaps_idempotently_in_any_order(spark, tmp_path):
    shared_record = make_notification(chargefee="50")
    reformatted_record = make_notification(chargefee="50.00")
    old_record = make_notification(NOON - DAY)
    tables = {
        "recharge_history": [
            make_history_row(1, shared_record),
            make_history_row(1, shared_record),
            make_history_row(2, old_record),
        ],
        "topic_messages": [
            make_message_row(
                1, {**shared_record, "chargefee": 50, "more": 1}, NOON - DAY
            ),
            make_message_row(2, None),
        ],
        "log_lines": [
            (1, "a", NOON, as_text(reformatted_record)),
            (2, "a", NOON, "{}"),
            (3, "a", NOON, "{"),
        ],
    }
    data = DataFolder(spark, write_data_folder(tmp_path / "data", **tables))
    job = ConsolidatedArchive(spark, str(tmp_path))
    with pytest.MonkeyPatch.context() as patch, pytest.raises(OSError):
        patch.setattr(job.records, "replace_days", broken_write)
        job.merge_topic(data.topic_messages)
    for _ in range(2):
        job.merge_logs(data.log_lines)
        job.merge_archive(data.history)
        job.merge_topic(data.topic_messages)
    assert_rows_equal(
        job.records.read().select("chargefee", *job.records.columns[6:]),
        [
            ("50", "20240305", NOON - DAY, 2, 1, 0),
            ("50.00", "20240305", NOON, 0, 0, 1),
            ("10", "20240304", NOON, 1, 0, 0),
            (None, "unknown", NOON, 0, 0, 1),
        ],
    )
    assert [
        batch for batch, day in list_day_partitions(tmp_path) if day == "day=20240304"
    ] == ["batch=1"]
    assert_rows_equal(
        job.quarantine.read().select("source", "row_id", "text"),
        [("topic", 2, None), ("log", 3, "{")],
    )


def test_skewed_day_is_merged_in_bounded_size_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(consolidation, "ROWS_PER_TASK", 100, raising=False)
    records = [
        *(make_notification(suffix=f"n{i}") for i in range(2000)),
        *[make_notification(suffix="n0")] * 500,
    ]
    history = [
        make_history_row(record_id, record) for record_id, record in enumerate(records)
    ]
    data = DataFolder(
        spark, write_data_folder(tmp_path / "data", recharge_history=history)
    )
    job = ConsolidatedArchive(spark, str(tmp_path))
    for load_id, load_df in (
        ("first", data.history),
        ("empty", data.history.limit(0)),
        ("second", data.history),
    ):
        job.merge_archive(load_df, load_id)
    assert_rows_equal(
        job.records.read().groupBy("archive_copies").count(), [(2, 1999), (1002, 1)]
    )
    assert (
        max(
            pq.read_metadata(path).num_rows
            for path in (tmp_path / "records").rglob("*.parquet")
        )
        <= 150
    )


def test_load_is_scanned_once_for_planning_and_once_for_merging(spark, tmp_path):
    history = [
        make_history_row(record_id, make_notification(suffix=f"n{record_id}"))
        for record_id in range(50)
    ]
    data = DataFolder(
        spark, write_data_folder(tmp_path / "data", recharge_history=history)
    )
    job = ConsolidatedArchive(spark, str(tmp_path))
    rows_read = spark.sparkContext.accumulator(0)
    job.merge_archive(with_read_counter(data.history, rows_read))
    assert rows_read.value == 2 * len(history) and job.records.read().count() == len(
        history
    )


def test_batched_loads_rewrite_shared_partition_once_and_are_idempotent(
    spark, tmp_path
):
    shared_record = make_notification()
    null_id_record = make_notification(requestId=None)
    empty_id_record = make_notification(requestId="")
    tables = {
        "recharge_history": [
            make_history_row(1, make_notification(NOON - DAY)),
            *[make_history_row(2, null_id_record)] * 2,
        ],
        "topic_messages": [
            make_message_row(*pair)
            for pair in enumerate([shared_record, shared_record, null_id_record, None])
        ],
        "log_lines": [
            (line_id, "a", NOON - DAY, as_text(line))
            for line_id, line in enumerate([shared_record, empty_id_record, "{}", ""])
        ],
    }
    data = DataFolder(spark, write_data_folder(tmp_path / "data", **tables))
    job = ConsolidatedArchive(spark, str(tmp_path))

    def merge_all():
        with job.one_batch():
            job.merge_archive(data.history)
            job.merge_topic(data.topic_messages)
            job.merge_logs(data.log_lines)
            job.merge_logs(data.log_lines)

    job.merge_archive(data.history)
    # The journal may also record a single-load batch using just the load name.
    Journal(spark, f"{tmp_path}/loads").append(loads=["archive-all"])
    with pytest.MonkeyPatch.context() as patch, pytest.raises(OSError):
        patch.setattr(job.records, "replace_days", broken_write)
        merge_all()
    with pytest.MonkeyPatch.context() as patch, pytest.raises(OSError):
        patch.setattr(job.quarantine, "append", broken_write)
        merge_all()
    merge_all()
    job.merge_topic(data.topic_messages)
    assert_rows_equal(
        job.records.read().select("request_id", "chargefee", *job.records.columns[6:]),
        [
            (
                make_notification(NOON - DAY)["requestId"],
                "10",
                "20240304",
                NOON,
                1,
                0,
                0,
            ),
            (shared_record["requestId"], "10", "20240305", NOON - DAY, 0, 2, 1),
            (None, "10", "unknown", NOON, 2, 1, 0),
            ("", "10", "unknown", NOON - DAY, 0, 0, 1),
            (None, None, "unknown", NOON - DAY, 0, 0, 1),
        ],
    )
    assert list_day_partitions(tmp_path) == [
        ("batch=0", "day=20240304"),
        ("batch=0", "day=unknown"),
        ("batch=1", "day=20240305"),
        ("batch=1", "day=unknown"),
    ]
    assert_rows_equal(
        job.quarantine.read().select("source", "row_id", "text"),
        [("topic", 3, None), ("log", 3, "")],
    )


@pytest.fixture
def data(spark, tmp_path):
    log_entries = [
        (request(suffix="unanswered"), NOON - DAY),
        (request(suffix="done"), NOON),
        (make_notification(suffix="done", chargefee="30"), NOON),
        (make_notification(suffix="corrected"), NOON),
        (make_notification(suffix="corrected", chargefee="20"), CUTOFF),
        (request(requestId=None), NOON - 2 * DAY),
        (request(requestId=None), CUTOFF),
    ]
    history = [
        make_history_row(record_id, *entry)
        for record_id, entry in enumerate(log_entries)
    ]
    return DataFolder(
        spark, write_data_folder(tmp_path / "data", recharge_history=history)
    )


EXPECTED_INVENTORY = [
    ("20240303", "1", 0, 0, 1, 0.0, 0.0),
    ("20240304", "1", 1, 1, 0, 0.0, 0.0),
    ("20240305", "1", 1, 1, 2, 10.0, 30.0),
    ("20240306", "1", 2, 0, 0, 20.0, 0.0),
]


def test_expiry_recovers_from_failure_and_rewrites_only_affected_partitions(
    spark, data, tmp_path
):
    archive = RetainedArchive(spark, str(tmp_path))
    archive.store(data.history)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(OSError):
        patch.setattr(archive.records, "replace_days", broken_write)
        archive.expire(CUTOFF, data.dictionary)
    assert archive.records.read().count() == 7 and archive.expired.read().count() == 2
    assert archive.expire(CUTOFF, data.dictionary) == []
    archive.store(data.history)
    assert_rows_equal(archive.inventory(CUTOFF, data.dictionary), EXPECTED_INVENTORY)
    assert list_day_partitions(tmp_path) == [
        ("batch=0", "day=20240304"),
        ("batch=0", "day=20240306"),
        ("batch=1", "day=20240305"),
    ]


def test_expiry_returns_superseded_partitions_from_earlier_run_without_deleting_them(
    spark, data, tmp_path
):
    RetainedArchive(spark, str(tmp_path)).store(data.history)
    archive = RetainedArchive(spark, str(tmp_path))
    superseded_paths = archive.expire(CUTOFF, data.dictionary)
    assert [path[-8:] for path in superseded_paths] == ["20240303", "20240305"] and len(
        list_day_partitions(tmp_path)
    ) == 5
    assert_rows_equal(archive.inventory(CUTOFF, data.dictionary), EXPECTED_INVENTORY)


def test_expiry_computes_totals_in_a_single_scan(spark, data, tmp_path, monkeypatch):
    archive = RetainedArchive(spark, str(tmp_path))
    rows_read = spark.sparkContext.accumulator(0)
    archive.store(data.history)
    stored_df = with_read_counter(archive.records.read(), rows_read)
    monkeypatch.setattr(archive.records, "read", lambda: stored_df)
    monkeypatch.setattr(archive.records, "replace_days", broken_write)
    with pytest.raises(OSError):
        archive.expire(CUTOFF, data.dictionary)
    assert rows_read.value == data.history.count()
    assert_rows_equal(
        archive.expired.read(), [("20240303", "1", 1, 0.0), ("20240305", "1", 2, 30.0)]
    )


def test_intraday_cutoff_retains_only_newer_rows_and_held_orders(spark, tmp_path):
    before_cutoff = NOON - timedelta(hours=1)
    retained_rows = [
        *[make_history_row(1, request(suffix="stuck"), NOON - DAY)] * 600,
        make_history_row(
            2,
            make_notification(suffix="stuck", chargefee=None, provinceCode=None),
            before_cutoff,
        ),
        make_history_row(
            3, make_notification(suffix="corrected", provinceCode="2"), before_cutoff
        ),
        *[
            make_history_row(
                4, make_notification(suffix="corrected", chargefee="20"), NOON
            )
        ]
        * 2,
        make_history_row(5, make_notification(requestId=None), NOON),
        make_history_row(6, request(requestId=""), before_cutoff),
        make_history_row(7, request(requestId=""), NOON + DAY),
    ]
    expired_rows = [
        make_history_row(8, request(suffix="done"), NOON - DAY),
        *[
            make_history_row(
                9,
                make_notification(suffix="done", chargefee="0.125", provinceCode=None),
                before_cutoff,
            )
        ]
        * 2,
        make_history_row(10, make_notification(requestId=None), before_cutoff),
        make_history_row(11, request(requestId="no start"), before_cutoff),
        make_history_row(12, {}, NOON - DAY),
    ]
    data = DataFolder(
        spark,
        write_data_folder(
            tmp_path / "data", recharge_history=[*retained_rows, *expired_rows]
        ),
    )
    archive = RetainedArchive(spark, str(tmp_path))
    archive.store(data.history)
    archive.expire(NOON, data.dictionary)
    assert_rows_equal(archive.records.read().drop("day"), retained_rows)
    assert_rows_equal(
        archive.inventory(NOON, data.dictionary),
        [
            ("20240304", "1", 600, 600, 1, 0.0, 0.0),
            ("20240304", None, 0, 0, 1, 0.0, 0.0),
            ("20240305", "1", 4, 1, 2, 40.0, 0.0),
            ("20240305", "2", 1, 1, 0, 10.0, 0.0),
            ("20240305", None, 1, 1, 2, 0.0, 0.25),
            ("20240306", "1", 1, 0, 0, 0.0, 0.0),
        ],
    )

"""Tests for batch job output after reruns and failures. All inputs are synthetic."""

import dataclasses
import gzip
import shutil
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.hostile import generate_adversarial_tables
from tests.support import (
    as_text,
    assert_matches_sql,
    assert_rows_equal,
    failure,
    make_notification,
    request,
    fetch_sql_rows,
    write_data_folder,
)
from topupflow.batch import dictionary, log_reports, log_storage
from topupflow.batch.backfill import DailyTotals
from topupflow.batch.facts import FactTable
from topupflow.batch.incremental import ProvinceHourTotals
from topupflow.batch.replay import NotificationStore
from topupflow.sources.tables import DataFolder
from topupflow.sources.text_files import LogInputs


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory):
    return DataFolder(
        spark,
        write_data_folder(
            tmp_path_factory.mktemp("hostile"), **generate_adversarial_tables(seed=5)
        ),
    )


@pytest.fixture
def inputs(tmp_path):
    (tmp_path / "logs" / "nested").mkdir(parents=True)
    lines = [
        make_notification(chargefee="10.50"),
        failure(),
        "",
        "{",
        "{",
        make_notification(requestId="20240305120"),
    ]
    (tmp_path / "logs" / "a.json").write_text("\n".join(map(as_text, lines)) + "\n")
    other_service_line = as_text(request(provinceCode=None)) + "\r\n"
    (tmp_path / "logs" / "nested" / "b.json.gz").write_bytes(
        gzip.compress(other_service_line.encode())
    )
    (tmp_path / "provinces.txt").write_bytes(b"1 Old\r\nlonely\r\n1 Ash\r\n")
    return LogInputs(str(tmp_path / "logs"), str(tmp_path / "provinces.txt"))


def broken_write(*_, **__):
    raise OSError("storage is down")


@pytest.mark.parametrize("blanks", [False, True])
def test_reports_count_all_services_and_quarantine_invalid_lines(
    spark, inputs, tmp_path, blanks
):
    job = log_reports.LogReportJob(
        spark,
        f"{tmp_path}/out",
        log_reports.DAILY_REPORTS,
        quarantine_blank_lines=blanks,
    )
    job.run(inputs, "001")
    assert_rows_equal(
        job.read(log_reports.FAILURE_RATE, "001"), [("Ash", 2, 0.5), (None, 1, 0.0)]
    )
    assert_rows_equal(
        job.read(log_reports.HOUR_TOTALS, "001"),
        [("Ash-2024030512", 2, 10.5), ("null-2024030512", 1, 10.0)],
    )
    expected_rejects = [
        ("a.json", "{", "malformed", 2),
        ("a.json", '{"', "short_request_id", 1),
    ]
    assert_rows_equal(
        job.quarantine.read().select(
            "file_name", F.substring("line", 1, 2), "reason", "copies"
        ),
        (
            [*expected_rejects, ("a.json", "", "malformed", 1)]
            if blanks
            else expected_rejects
        ),
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/out/dictionary_rejects").select(
            "line_no", "line"
        ),
        [(2, "lonely")],
    )


def test_write_failure_fails_the_run_and_retry_creates_no_duplicates(
    spark, inputs, tmp_path
):
    job = log_reports.LogReportJob(spark, f"{tmp_path}/out", log_reports.DAILY_REPORTS)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        OSError, match="storage is down"
    ):
        patch.setattr(job.tables[log_reports.HOUR_TOTALS], "append", broken_write)
        job.run(inputs, "monday")
    job.run(inputs, "monday")
    assert [table.read().count() for table in job.tables.values()] == [2, 2, 2]
    job.run(inputs, "tuesday")
    assert [table.read().count() for table in job.tables.values()] == [4, 4, 4]


def test_reports_that_fail_reconciliation_are_not_published(spark, inputs, tmp_path):
    hourly_report = log_reports.HOUR_TOTALS
    incomplete_report = dataclasses.replace(
        hourly_report,
        build=lambda totals_df: hourly_report.build(
            totals_df.filter("province IS NOT NULL")
        ),
    )
    job = log_reports.LogReportJob(
        spark, f"{tmp_path}/out", [log_reports.FAILURE_RATE, incomplete_report]
    )
    with pytest.raises(log_reports.ReportMismatchError):
        job.run(inputs, "monday")
    assert not any(table.labels() for table in job.tables.values())


def test_rejects_run_id_with_path_traversal(spark, inputs, tmp_path):
    with pytest.raises(ValueError, match="run id"):
        log_reports.LogReportJob(
            spark, f"{tmp_path}/out", log_reports.DAILY_REPORTS
        ).run(inputs, "../*")


def test_publishing_the_dictionary_replaces_its_entries(spark, inputs, tmp_path):
    statuses_df = dictionary.publish_dictionary(
        spark, inputs.dictionary_file, f"{tmp_path}/out"
    )
    assert_rows_equal(
        statuses_df,
        [
            (1, "1", "Old", "overridden"),
            (2, None, None, "rejected"),
            (3, "1", "Ash", "active"),
        ],
    )
    Path(inputs.dictionary_file).write_text("2 Birch")
    dictionary.publish_dictionary(spark, inputs.dictionary_file, f"{tmp_path}/out")
    assert_rows_equal(
        dictionary.get_active_entries_table(spark, f"{tmp_path}/out").read(),
        [("2", "Birch")],
    )


def test_dictionary_history_handles_backdated_and_duplicate_updates(
    spark, data, tmp_path
):
    history = dictionary.DictionaryHistory(spark, str(tmp_path))
    updates_df = data.table("province_updates")
    history.begin_with(data.table("province_lines"))
    for batch_filter in ("update_no < 3", "update_no >= 3", "update_no < 5"):
        history.merge(updates_df.filter(batch_filter))
    assert_matches_sql(history.read(), "province_dictionary_history", data.path)


def test_validation_accepts_countable_records(data, tmp_path):
    accepted_df = log_storage.validate_logs(
        data.log_lines, f"{tmp_path}/out", "monday"
    ).accepted
    assert_rows_equal(
        accepted_df,
        fetch_sql_rows(
            data.path, f"SELECT {', '.join(accepted_df.columns)} FROM counted"
        ),
    )


def test_strict_validation_publishes_only_when_all_lines_are_valid(data, tmp_path):
    with pytest.raises(Exception, match="rejected line"):
        log_storage.validate_logs(
            data.log_lines, f"{tmp_path}/strict", "monday", strict=True
        )
    assert not [
        *tmp_path.glob("strict/batch=*/attempt=*/verdict=*"),
        *tmp_path.rglob("_SUCCESS"),
    ]
    accepted_df = log_storage.validate_logs(
        data.log_lines, f"{tmp_path}/lenient", "monday"
    ).accepted
    valid_lines_df = data.log_lines.join(accepted_df, "line_id", "left_semi")
    for _ in range(2):
        stored_logs = log_storage.validate_logs(
            valid_lines_df, f"{tmp_path}/strict", "monday", strict=True
        )
        assert stored_logs.accepted.count() == accepted_df.count()


def test_compaction_preserves_fields_and_writes_one_file_per_small_partition(
    data, tmp_path
):
    stored_logs = log_storage.compact_logs(data.log_lines, f"{tmp_path}/out", "monday")
    records_df = stored_logs.accepted.drop("day")
    assert_rows_equal(
        records_df,
        fetch_sql_rows(
            data.path,
            f"SELECT {', '.join(records_df.columns)} FROM logs WHERE NOT malformed",
        ),
    )
    assert_rows_equal(
        stored_logs.quarantine.select("line"),
        fetch_sql_rows(data.path, "SELECT line FROM logs WHERE malformed"),
    )
    partition_dirs = list(
        tmp_path.glob("out/batch=monday/attempt=*/verdict=accepted/day=*")
    )
    assert partition_dirs and all(
        len(list(path.glob("*.parquet"))) == 1 for path in partition_dirs
    )


def test_loads_are_applied_exactly_once_across_failures_and_reruns(
    spark, data, tmp_path
):
    job = ProvinceHourTotals(spark, str(tmp_path))
    initial_loads = job.merge_new_loads(
        data.log_lines, data.dictionary, before=date(2024, 2, 20)
    )
    for table, write_method in ((job.totals, "merge"), (job.applied_loads, "append")):
        with pytest.MonkeyPatch.context() as patch, pytest.raises(OSError):
            patch.setattr(table, write_method, broken_write)
            job.merge_new_loads(data.log_lines, data.dictionary)
    resumed_job = ProvinceHourTotals(spark, str(tmp_path))
    remaining_loads = resumed_job.merge_new_loads(data.log_lines, data.dictionary)
    assert (
        initial_loads and remaining_loads and max(initial_loads) < min(remaining_loads)
    )
    assert resumed_job.merge_new_loads(data.log_lines, data.dictionary) == []
    assert_matches_sql(
        resumed_job.totals.read(), "incremental_province_hour_merge", data.path
    )
    load_counts_query = (
        "SELECT strftime(landed_at, '%Y-%m-%d'), count(*) FROM counted GROUP BY 1"
    )
    assert_rows_equal(
        spark.read.json(f"{tmp_path}/applied_loads"),
        fetch_sql_rows(data.path, load_counts_query),
    )


def test_fact_table_rebuild_overwrites_day_partitions(spark, data, tmp_path):
    table = FactTable(spark, str(tmp_path))
    for _ in range(2):
        table.rebuild(data.history, data.dictionary)
    assert_matches_sql(table.facts.read(), "recharge_fact_table", data.path)
    rejected_query = "SELECT record_id FROM archive WHERE service_name IS NULL OR (notification AND NOT valid)"
    assert_rows_equal(
        table.quarantine.read().select("record_id"),
        fetch_sql_rows(data.path, rejected_query),
    )


def test_backfill_is_idempotent_and_skips_unaffected_partitions(spark, data, tmp_path):
    totals = DailyTotals(spark, str(tmp_path))
    cutoff = datetime(2024, 2, 26)
    totals.publish(data.notifications, cutoff)
    published_files = set(Path(totals.table.path).rglob("*.parquet"))
    for _ in range(2):
        totals.backfill(data.notifications)
        assert_matches_sql(totals.table.read(), "late_record_backfill", data.path)
    unaffected_partitions = {
        f"day={row.day}"
        for row in totals.table.read().filter("NOT rewritten").collect()
    }
    retained_files = published_files & set(Path(totals.table.path).rglob("*.parquet"))
    assert retained_files == {
        path for path in published_files if path.parent.name in unaffected_partitions
    }
    assert 0 < len(retained_files) < len(published_files)


def test_backfill_recovers_from_interrupted_partition_swap(spark, data, tmp_path):
    totals = DailyTotals(spark, str(tmp_path))
    totals.publish(data.notifications, datetime(2024, 2, 26))
    shutil.rmtree(Path(totals.table.path) / "day=20240225")
    totals.backfill(data.notifications)
    assert_matches_sql(totals.table.read(), "late_record_backfill", data.path)


def test_backfill_requires_prior_publish_and_cutoff_cannot_decrease(
    spark, data, tmp_path
):
    totals = DailyTotals(spark, str(tmp_path))
    with pytest.raises(ValueError, match="nothing has been published"):
        totals.backfill(data.notifications)
    for cutoff in (datetime(2024, 2, 26), datetime(2024, 3, 1)):
        totals.publish(data.notifications, cutoff)
        totals.backfill(data.notifications)
    full_totals_query = (
        "SELECT day, province, count(*), sum(amount) FROM notifications GROUP BY ALL"
    )
    assert_rows_equal(
        totals.table.read().select("day", "province", "orders", "amount"),
        fetch_sql_rows(data.path, full_totals_query),
    )
    with pytest.raises(ValueError, match="already published"):
        totals.publish(data.notifications, datetime(2024, 2, 26))


def test_replay_moves_recovered_records_out_of_quarantine_exactly_once(
    spark, data, tmp_path
):
    store = NotificationStore(spark, str(tmp_path))
    store.load(data.history)
    accepted_count = store.accepted.read().count()
    rejected_rows = store.quarantine.read().collect()
    with pytest.MonkeyPatch.context() as patch, pytest.raises(OSError):
        patch.setattr(store.quarantine, "replace", broken_write)
        store.replay()
    for _ in range(2):
        store.replay()
        assert_matches_sql(store.recovered(), "rejected_notification_replay", data.path)
        recovered_ids = {row.record_id for row in store.recovered().collect()}
        assert recovered_ids and store.accepted.read().count() == accepted_count + len(
            recovered_ids
        )
        assert_rows_equal(
            store.quarantine.read(),
            [row for row in rejected_rows if row.record_id not in recovered_ids],
        )

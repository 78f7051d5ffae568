"""Streaming results must not depend on batch boundaries, message order, restarts or crashes."""

import os
import random
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.hostile import generate_adversarial_tables
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    fetch_sql_rows,
    write_data_folder,
    write_table,
)
from topupflow import storage
from topupflow.operators.provinces import load_dated_dictionary
from topupflow.sinks.tables import AppendTable
from topupflow.sources.tables import DataFolder
from topupflow.sources.topic import ParquetTopic
from topupflow.streaming import counters, deadlines, landing, metrics, monitors, orders
from topupflow.streaming.intake import CATCH_UP, TriggerConfig

TABLES = generate_adversarial_tables(seed=2)


def job_factory(job_cls):
    return lambda data, output: job_cls(data.spark, output)


def dictionary_job_factory(job_cls):
    return lambda data, output: job_cls(data.spark, output, data.dictionary)


def counter_job_factory(metric):
    return lambda data, output: counters.CounterJob(
        data.spark, output, [metric], data.dictionary
    )


def warm_start(data, output):
    return orders.WarmStartTotalsJob(data.spark, output, data.dictionary, data.history)


def renamed(data, output):
    dated_dictionary = load_dated_dictionary(
        data.table("province_lines"), data.table("province_updates")
    )
    return orders.PointInTimeProvinceTotalsJob(data.spark, output, dated_dictionary)


ORDER_INDEPENDENT_JOBS = {
    "stream_all_metrics_one_pass": dictionary_job_factory(counters.DashboardJob),
    "stream_national_totals": counter_job_factory(metrics.NATIONAL_TOTALS),
    "stream_province_success_rate": counter_job_factory(metrics.PROVINCE_RATES),
    "stream_hourly_orders_and_amount": counter_job_factory(metrics.HOURLY_ORDERS),
    "stream_province_success_snapshots": dictionary_job_factory(
        counters.ProvinceSnapshotJob
    ),
    "stream_province_top10": dictionary_job_factory(counters.ProvinceLeaderboardJob),
    "stream_dead_letters": job_factory(landing.DeadLetterJob),
    "stream_topic_archive": job_factory(landing.TopicArchiveJob),
    "stream_orders_per_interval": job_factory(monitors.ThroughputJob),
    "stream_hourly_reject_counts": job_factory(monitors.RejectCountJob),
    "stream_sliding_failure_alerts": dictionary_job_factory(monitors.FailureAlertJob),
    "stream_silent_province_alerts": dictionary_job_factory(
        monitors.LowResponseRateAlertJob
    ),
    "stream_failure_bursts": dictionary_job_factory(monitors.FailureBurstJob),
    "stream_deduplicated_hourly_totals": job_factory(
        orders.DeduplicatedHourlyTotalsJob
    ),
    "stream_warm_start_totals": warm_start,
    "stream_order_status_upsert": dictionary_job_factory(orders.OrderStatusJob),
    "stream_settled_province_totals": dictionary_job_factory(
        orders.LatestOrderTotalsJob
    ),
    "stream_totals_with_renamed_provinces": renamed,
}
ORDER_DEPENDENT_JOBS = {
    "stream_request_answer_match": job_factory(deadlines.RequestResponseMatchJob),
    "stream_hour_close_with_late_rows": job_factory(deadlines.HourlyFinalizationJob),
}
JOBS = ORDER_INDEPENDENT_JOBS | ORDER_DEPENDENT_JOBS


class RecoveryHarness:
    """Writes messages to a topic directory in three parts and creates a new job instance for each run."""

    def __init__(self, data: DataFolder, folder: Path, plan: str):
        self.data = data
        self.folder = folder
        self.plan = plan
        self.topic = ParquetTopic(str(folder / "topic"), files_per_delivery=1)
        self.progress = str(folder / "progress")
        messages = TABLES["topic_messages"]
        if plan in ORDER_INDEPENDENT_JOBS:
            messages = random.Random(0).sample(messages, len(messages))
        boundaries = [
            0,
            len(messages) * 3 // 10,
            len(messages) * 13 // 20,
            len(messages),
        ]
        self._parts = [
            messages[start:end] for start, end in zip(boundaries, boundaries[1:])
        ]

    def deliver(self, *parts: int) -> None:
        for part in parts:
            path = self.folder / "topic" / f"{part}.parquet"
            write_table(path, "topic_messages", self._parts[part])
            os.utime(path, (1000 + part, 1000 + part))

    def run(self, trigger: TriggerConfig = CATCH_UP):
        job = JOBS[self.plan](self.data, str(self.folder / "output"))
        job.run(self.topic, self.progress, trigger)
        return job

    def lose_last_commit(self) -> None:
        """Simulate a crash after the table writes but before Spark commits the batch to the checkpoint."""
        commits_dir = self.folder / "progress" / "checkpoint" / "commits"
        batch = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        for name in (str(batch), f".{batch}.crc"):
            (commits_dir / name).unlink()

    def assert_complete(self, job) -> None:
        job.finish(self.topic, self.progress)
        assert_matches_sql(job.read(), self.plan, self.data.path)


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory):
    return DataFolder(
        spark, write_data_folder(tmp_path_factory.mktemp("hostile"), **TABLES)
    )


def inject_write_failure(patch: pytest.MonkeyPatch, table: str, batch: int) -> None:
    original_append = AppendTable.append

    def failing_append(self, df, label, partition_by=()):
        if f"/output/{table}" in self.path and label == batch:
            raise OSError("storage is down")
        original_append(self, df, label, partition_by)

    patch.setattr(AppendTable, "append", failing_append)


@pytest.mark.parametrize("plan", JOBS)
def test_batch_replay_after_restart_is_idempotent(data, tmp_path, plan):
    harness = RecoveryHarness(data, tmp_path, plan)
    harness.deliver(0, 1)
    harness.run()
    harness.lose_last_commit()
    harness.deliver(2)
    harness.assert_complete(harness.run())


@pytest.mark.parametrize(
    ("plan", "table", "batch"),
    [
        ("stream_all_metrics_one_pass", "hourly_amount", 1),
        ("stream_province_top10", "province_board", 2),
        ("stream_dead_letters", "dead_letters", 1),
        ("stream_deduplicated_hourly_totals", "hourly_totals", 1),
        ("stream_settled_province_totals", "settled_totals", 1),
        ("stream_settled_province_totals", "orders", 1),
        ("stream_request_answer_match", "decided", 1),
        ("stream_hour_close_with_late_rows", "closed_hours", 1),
    ],
)
def test_recovers_from_crash_between_table_writes(data, tmp_path, plan, table, batch):
    harness = RecoveryHarness(data, tmp_path, plan)
    harness.deliver(0, 1, 2)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="storage is down"
    ):
        inject_write_failure(patch, table, batch)
        harness.run()
    harness.assert_complete(harness.run())


def test_dashboard_excludes_partially_written_batch(data, tmp_path):
    harness = RecoveryHarness(data, tmp_path, "stream_all_metrics_one_pass")
    harness.deliver(0)
    job = harness.run()
    first_batch = job.read().collect()
    harness.deliver(1)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="storage is down"
    ):
        inject_write_failure(patch, "hourly_amount", 1)
        harness.run()
    assert_rows_equal(job.read(), first_batch)


def test_rate_limit_bounds_every_batch_and_can_change_after_crash(data, tmp_path):
    harness = RecoveryHarness(data, tmp_path, "stream_province_success_snapshots")
    harness.deliver(0, 1, 2)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="storage is down"
    ):
        inject_write_failure(patch, "province_snapshots", 1)
        harness.run(TriggerConfig(interval_seconds=1, shard_rate=200, drain=True))
    job = harness.run(CATCH_UP)
    harness.assert_complete(job)

    num_batches = (
        data.topic_messages.groupBy("shard")
        .count()
        .agg(F.ceil(F.max("count") / 200))
        .first()[0]
    )
    assert num_batches > 2
    assert job.snapshots.batches() == list(range(num_batches))
    assert (
        job.snapshots.read_labelled()
        .groupBy("batch", "province")
        .count()
        .filter("count > 1")
        .isEmpty()
    )
    batched_sql = "SELECT *, (row_number() OVER (PARTITION BY shard ORDER BY shard_offset) - 1) // 200 AS batch FROM topic"
    expected_counts = fetch_sql_rows(
        data.path,
        f"SELECT count(*) FILTER (notification), batch FROM ({batched_sql}) GROUP BY batch",
    )
    assert_rows_equal(job.batch_counts.read_labelled(), expected_counts)
    missing_fields_filter = (
        "service_name IS NULL OR (notification AND bussiness_rst IS NULL)"
    )
    assert_rows_equal(
        job.quarantine.read().select("message_id", "payload"),
        fetch_sql_rows(
            data.path,
            f"SELECT message_id, payload FROM topic WHERE {missing_fields_filter}",
        ),
    )


def test_counter_quarantine_matches_dead_letters(data, tmp_path):
    harness = RecoveryHarness(data, tmp_path, "stream_all_metrics_one_pass")
    harness.deliver(0, 1, 2)
    assert_matches_sql(
        harness.run().quarantine.read(), "stream_dead_letters", data.path
    )


def test_rejects_mismatched_output_and_checkpoint(data, tmp_path):
    landing.DeadLetterJob(data.spark, f"{tmp_path}/output").run(
        data.topic, f"{tmp_path}/progress", CATCH_UP
    )
    for output, progress in (
        ("output", "other_progress"),
        ("other_output", "progress"),
    ):
        with pytest.raises(ValueError, match="do not belong"):
            landing.DeadLetterJob(data.spark, f"{tmp_path}/{output}").start(
                data.topic, f"{tmp_path}/{progress}"
            )


@pytest.mark.parametrize(
    "plan", [*ORDER_DEPENDENT_JOBS, "stream_silent_province_alerts"]
)
def test_reorders_out_of_order_files_with_small_byte_limit(data, tmp_path, plan):
    harness = RecoveryHarness(data, tmp_path, plan)
    harness.deliver(0, 1, 2)
    os.utime(tmp_path / "topic" / "0.parquet", (2000, 2000))
    harness.topic = replace(
        harness.topic,
        files_per_delivery=None,
        bytes_per_delivery=1,
        segment_messages=500,
    )
    harness.assert_complete(harness.run())
    assert (tmp_path / "progress" / "checkpoint" / "sources" / "0" / "2").exists()


def test_rate_limit_can_be_added_after_unthrottled_catch_up(data, tmp_path):
    harness = RecoveryHarness(data, tmp_path, "stream_national_totals")
    harness.deliver(0, 1)
    harness.run()
    harness.lose_last_commit()
    harness.deliver(2)
    harness.assert_complete(harness.run(TriggerConfig(drain=True)))


def test_sorting_resumes_after_crash_between_segments(data, tmp_path):
    harness = RecoveryHarness(data, tmp_path, "stream_national_totals")
    original_put_in_place = storage.put_in_place
    harness.deliver(0, 1, 2)

    def failing_put_in_place(spark, staging_path, path, modified_ms):
        if path.endswith("1.parquet"):
            raise OSError("storage is down")
        original_put_in_place(spark, staging_path, path, modified_ms)

    trigger = TriggerConfig(interval_seconds=1, shard_rate=400, drain=True)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="storage is down"
    ):
        patch.setattr(storage, "put_in_place", failing_put_in_place)
        harness.run(trigger)
    harness.assert_complete(harness.run(trigger))


def test_interrupted_catch_up_persists_offsets_and_resumes(data, tmp_path):
    rate_limit = 30 * 8 // data.spark.sparkContext.defaultParallelism or 1
    trigger = TriggerConfig(interval_seconds=1, shard_rate=rate_limit, drain=True)
    job = landing.OffsetTrackingJob(data.spark, f"{tmp_path}/output")
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="storage is down"
    ):
        inject_write_failure(patch, "ledger", 2)
        job.run(data.topic, f"{tmp_path}/progress", trigger)
    assert job.positions.read().count() == 3 and job.ledger.batches() == [0, 1]
    job.run(data.topic, f"{tmp_path}/progress", trigger)
    batched_sql = f"SELECT *, (row_number() OVER (PARTITION BY shard ORDER BY shard_offset) - 1) // {rate_limit} AS batch FROM topic"
    range_columns = "batch, shard, min(shard_offset), max(shard_offset) + 1, count(*), count(*) FILTER (notification)"
    assert_rows_equal(
        job.read(),
        fetch_sql_rows(
            data.path, f"SELECT {range_columns} FROM ({batched_sql}) GROUP BY ALL"
        ),
    )

"""Tests for streaming job output tables between micro-batches. All messages are synthetic."""

import os
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support import (
    NOON,
    assert_rows_equal,
    failure,
    make_message_row,
    make_notification,
    request,
    format_timestamp,
    write_table,
)
from topupflow.batch.dictionary import open_dictionary
from topupflow.operators.reuse import create_local_dataframe
from topupflow.sources.text_files import read_dictionary_file, read_log_folder
from topupflow.sources.topic import KafkaTopic, ParquetTopic, kafka_records_to_messages
from topupflow.streaming import counters, deadlines, landing, metrics, monitors, orders
from topupflow.streaming.intake import CATCH_UP, LIVE, TriggerConfig
from topupflow.streaming.job import stop_gracefully


class StreamHarness:
    """Write records, or (record, arrival time) pairs, to a Parquet-backed topic and run a job to consume them."""

    def __init__(self, base_dir: Path):
        self.folder = base_dir
        self.output = str(base_dir / "output")
        self.progress = str(base_dir / "progress")
        self.topic = ParquetTopic(str(base_dir / "topic"))
        self._sent = 0

    def send(self, *records) -> None:
        timestamped_records = [
            record if isinstance(record, tuple) else (record, NOON)
            for record in records
        ]
        rows = [
            make_message_row(self._sent + index, *pair)
            for index, pair in enumerate(timestamped_records)
        ]
        write_table(
            self.folder / "topic" / f"{self._sent}.parquet", "topic_messages", rows
        )
        self._sent += len(rows)

    def through(self, job, *records, pace: TriggerConfig = CATCH_UP):
        self.send(*records)
        job.run(self.topic, self.progress, pace)
        return job.read()


@pytest.fixture
def feed(tmp_path):
    return StreamHarness(tmp_path)


@pytest.fixture(scope="module")
def dictionary(spark):
    return create_local_dataframe(
        spark, [("1", "Ash"), ("2", "Birch")], "code string, name string"
    )


def noon_plus(minutes: float) -> datetime:
    return NOON + timedelta(minutes=minutes)


def test_running_job_processes_new_files_and_stops_gracefully(spark, feed):
    job = counters.CounterJob(
        spark, feed.output, [metrics.DAILY_AMOUNT, metrics.DAILY_SUCCESSES]
    )
    feed.send(make_notification(chargefee="1.90"), failure(noon_plus(24 * 60)))
    queries = job.start(feed.topic, feed.progress, TriggerConfig(interval_seconds=0.1))
    for query in queries:
        query.processAllAvailable()
    feed.send(make_notification(chargefee="1.90"))
    for query in queries:
        query.processAllAvailable()
        stop_gracefully(query)
        assert not query.isActive and query.exception() is None
    assert_rows_equal(job.read(), [("20240305", 2), ("20240306", 0)])
    assert_rows_equal(
        job.tables["daily_successes"].read(),
        [("20240305", 2, 3.8), ("20240306", 0, 0.0)],
    )


def test_files_are_processed_regardless_of_modification_time(spark, feed):
    job = counters.CounterJob(spark, feed.output, [metrics.DAILY_AMOUNT])
    feed.through(job, make_notification())
    feed.send(make_notification())
    os.utime(feed.folder / "topic" / "1.parquet", (1000, 1000))
    assert_rows_equal(feed.through(job, make_notification()), [("20240305", 30)])


def test_province_lookup_is_loaded_once_and_rejected_lines_are_saved(
    spark, feed, tmp_path
):
    lookup_path = tmp_path / "provinces.txt"
    lookup_path.write_text("1 Ash\nlonely\n")
    lookup_df = open_dictionary(
        read_dictionary_file(spark, str(lookup_path)), feed.output
    )
    lookup_path.write_text("1 Changed\n")
    job = counters.CounterJob(spark, feed.output, [metrics.FAILURES], lookup_df)
    result_df = feed.through(
        job, failure(), failure(provinceCode=None), failure(provinceCode="null")
    )
    assert_rows_equal(result_df, [("2024030512--Ash", 1), ("2024030512--null", 2)])
    assert_rows_equal(
        spark.read.parquet(f"{feed.output}/dictionary_rejects").select(
            "line_no", "line"
        ),
        [(2, "lonely")],
    )


def test_province_retains_count_when_reentering_leaderboard(spark, feed, dictionary):
    job = counters.ProvinceLeaderboardJob(spark, feed.output, dictionary, places=1)
    assert_rows_equal(feed.through(job, failure()), [(1, "Ash", 1, 0)])
    assert_rows_equal(
        feed.through(job, *[make_notification(provinceCode="2")] * 2),
        [(1, "Birch", 2, 2)],
    )
    assert_rows_equal(
        feed.through(job, make_notification(chargefee="abc")), [(1, "Ash", 2, 1)]
    )


def test_alert_is_retracted_when_late_successes_lower_failure_rate(
    spark, feed, dictionary
):
    job = monitors.FailureAlertJob(spark, feed.output, dictionary)
    windows = ["202403051140", "202403051150", "202403051200"]
    assert_rows_equal(
        feed.through(job, failure(), failure()),
        [("Ash", window, 2, 2, 1.0) for window in windows],
    )
    assert_rows_equal(
        feed.through(job, *[make_notification(noon_plus(10))] * 3),
        [("Ash", windows[0], 2, 2, 1.0)],
    )


def test_late_failure_merges_two_bursts(spark, feed, dictionary):
    job = monitors.FailureBurstJob(spark, feed.output, dictionary)
    assert (
        feed.through(
            job, *(failure(noon_plus(minute)) for minute in (0, 1, 11, 12))
        ).count()
        == 2
    )
    assert_rows_equal(
        feed.through(job, failure(noon_plus(6))),
        [
            (
                "Ash",
                "9999",
                format_timestamp(noon_plus(0)),
                format_timestamp(noon_plus(12)),
                5,
                50.0,
            )
        ],
    )
    assert spark.read.parquet(f"{feed.output}/bursts/snapshots/batch=1").count() == 1


def test_burst_extended_back_across_midnight_moves_to_previous_day(
    spark, feed, dictionary
):
    job = monitors.FailureBurstJob(spark, feed.output, dictionary)
    assert (
        feed.through(job, failure(noon_plus(721)), failure(noon_plus(722))).count() == 1
    )
    assert_rows_equal(
        feed.through(job, failure(noon_plus(718))),
        [
            (
                "Ash",
                "9999",
                format_timestamp(noon_plus(718)),
                format_timestamp(noon_plus(722)),
                3,
                30.0,
            )
        ],
    )
    assert_rows_equal(
        feed.through(job, failure(noon_plus(727))),
        [
            (
                "Ash",
                "9999",
                format_timestamp(noon_plus(718)),
                format_timestamp(noon_plus(727)),
                4,
                40.0,
            )
        ],
    )


def test_response_rate_counts_distinct_orders_not_messages(spark, feed, dictionary):
    job = monitors.LowResponseRateAlertJob(spark, feed.output, dictionary)
    retried_order_records = [
        *[request(provinceCode="2")] * 3,
        make_notification(provinceCode="2"),
    ]
    low_response_records = [
        *(request(suffix=suffix) for suffix in "abcd"),
        *[make_notification(suffix="a")] * 3,
    ]
    assert_rows_equal(
        feed.through(job, *retried_order_records, *low_response_records),
        [("Ash", "202403051200", 4, 1)],
    )
    assert_rows_equal(
        feed.through(job, failure(suffix="a"), failure(suffix="b", provinceCode="2")),
        [("Ash", "202403051200", 4, 2)],
    )
    assert_rows_equal(feed.through(job, make_notification(suffix="c")), [])


def test_batch_reads_and_rewrites_only_affected_day_partitions(spark, feed):
    job = counters.CounterJob(spark, feed.output, [metrics.HOURLY_SUCCESSES])
    feed.through(
        job, *(make_notification(noon_plus(-1440 * day)) for day in range(1, 31))
    )
    feed.through(job, make_notification())
    table = job.tables["hourly_successes"]
    assert all("batch=1" in file for file in table.read({"20240305"}).inputFiles())
    assert feed.through(job, make_notification()).count() == 31
    rewritten_df = spark.read.parquet(
        f"{feed.output}/hourly_successes/snapshots/batch=2"
    )
    assert_rows_equal(rewritten_df.select("hour", "successes"), [("2024030512", 2)])


def test_order_totals_apply_newer_corrections_and_ignore_stale_ones(
    spark, feed, dictionary
):
    job = orders.LatestOrderTotalsJob(spark, feed.output, dictionary)
    assert_rows_equal(
        feed.through(job, make_notification(took_ms=2000)),
        [("20240305", "Ash", 1, 1, 10.0)],
    )
    corrected_rows = [("20240305", "Birch", 1, 0, 0.0)]
    assert_rows_equal(
        feed.through(job, failure(took_ms=3000, provinceCode="2")), corrected_rows
    )
    assert_rows_equal(
        feed.through(job, make_notification(took_ms=1000)), corrected_rows
    )


def test_pending_requests_persist_across_restarts_until_resolved(spark, feed):
    def run_match_job(*records):
        return feed.through(
            deadlines.RequestResponseMatchJob(spark, feed.output), *records
        ).drop("request_id")

    assert_rows_equal(
        run_match_job(
            (failure(suffix="early"), noon_plus(-4)),
            request(suffix="a"),
            request(suffix="b"),
        ),
        [],
    )
    expected = [(3, "failed", 0)]
    assert_rows_equal(
        run_match_job(
            (request(suffix="early"), noon_plus(1)),
            (make_notification(suffix="a"), noon_plus(5)),
        ),
        expected,
    )
    expected += [(1, "succeeded", 4), (2, "timed_out", None)]
    assert_rows_equal(
        run_match_job(
            (make_notification(suffix="b"), noon_plus(5.001)),
            (request(suffix="c"), noon_plus(6)),
        ),
        expected,
    )
    job = deadlines.RequestResponseMatchJob(spark, feed.output)
    job.finish(feed.topic, feed.progress)
    job.finish(feed.topic, feed.progress)
    assert_rows_equal(
        job.read().drop("request_id"), [*expected, (6, "timed_out", None)]
    )


def test_late_records_do_not_change_published_hourly_totals(spark, feed):
    job = deadlines.HourlyFinalizationJob(spark, feed.output)
    assert_rows_equal(feed.through(job, (make_notification(), noon_plus(69.999))), [])
    assert_rows_equal(
        feed.through(job, (make_notification(), noon_plus(70))),
        [("2024030512", 1, 10.0, 1, 10.0)],
    )
    out_of_order_record = (make_notification(), noon_plus(30))
    assert_rows_equal(
        feed.through(job, out_of_order_record), [("2024030512", 1, 10.0, 2, 20.0)]
    )


def test_grace_period_keeps_hourly_window_open_for_lagging_shard(spark, feed):
    job = deadlines.HourlyFinalizationJob(spark, feed.output, grace_seconds=60)
    assert_rows_equal(feed.through(job, (make_notification(), noon_plus(70))), [])
    result_df = feed.through(
        job, (make_notification(), noon_plus(69.5)), (failure(), noon_plus(71))
    )
    assert_rows_equal(result_df, [("2024030512", 1, 10.0, 2, 10.0)])


def test_offset_tracking_resumes_from_stored_offsets(spark, feed):
    trigger_config = TriggerConfig(interval_seconds=1, shard_rate=2, drain=True)
    first_run_rows = [(0, 0, 0, 4, 2, 1), (1, 0, 6, 7, 1, 0)]
    assert_rows_equal(
        feed.through(
            landing.OffsetTrackingJob(spark, feed.output),
            make_notification(),
            None,
            "{",
            pace=trigger_config,
        ),
        first_run_rows,
    )
    result_df = feed.through(
        landing.OffsetTrackingJob(spark, feed.output), failure(), pace=trigger_config
    )
    assert_rows_equal(result_df, [*first_run_rows, (2, 0, 9, 10, 1, 1)])


def test_offset_tracking_does_not_skip_out_of_order_offsets(spark, feed):
    job = landing.OffsetTrackingJob(spark, feed.output)
    write_table(
        feed.folder / "topic" / "later.parquet",
        "topic_messages",
        [make_message_row(50, "{")],
    )
    job.run(feed.topic, feed.progress, TriggerConfig(drain=True))
    assert_rows_equal(
        feed.through(job, failure(), pace=TriggerConfig(drain=True)),
        [(0, 0, 150, 151, 1, 0), (1, 0, 0, 1, 1, 1)],
    )


def test_topic_archive_is_readable_as_log_folder(spark, feed):
    job = landing.TopicArchiveJob(spark, feed.output)
    assert_rows_equal(feed.through(job, None), [])
    assert_rows_equal(
        feed.through(job, "a\r\né", "", ("{}", noon_plus(24 * 60))),
        [("20240305", 2, 5), ("20240306", 1, 2)],
    )
    (
        Path(job.log_folder) / "arrival_day=20240305" / "left-by-a-failed-task.txt"
    ).write_text("{}\n")
    assert_rows_equal(
        read_log_folder(spark, job.log_folder).select("line"),
        [("a  é",), ("",), ("{}",)],
    )


def test_dead_letter_job_routes_valid_notifications_to_clean_table(spark, feed):
    job = landing.DeadLetterJob(spark, feed.output)
    assert_rows_equal(
        feed.through(job, request(), failure(), "{").select("message_id", "reason"),
        [(2, "malformed")],
    )
    assert_rows_equal(
        job.clean.read().select("message_id", "bussiness_rst"), [(1, "9999")]
    )


def test_kafka_options_use_earliest_offsets_and_live_rate_limit():
    assert LIVE.trigger == {"processingTime": "2000 milliseconds"}
    assert KafkaTopic("broker.example:9092", "recharges", shards=6).options(
        LIVE.shard_cap
    ) == {
        "kafka.bootstrap.servers": "broker.example:9092",
        "subscribe": "recharges",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "24000",
    }


def test_kafka_options_pass_through_consumer_group_and_custom_settings():
    settings = {"kafka.security.protocol": "SASL_SSL", "startingOffsets": "latest"}
    topic = KafkaTopic(
        "broker.example:9092", "recharges", 6, group="wall", settings=settings
    )
    assert topic.options(None).items() >= {"kafka.group.id": "wall", **settings}.items()
    assert "SASL" not in repr(topic)


def test_converts_kafka_records_to_messages(spark):
    arrival_time = datetime(2024, 3, 10, 2, 30)
    records_df = create_local_dataframe(
        spark,
        [(3, 7, b"{}"), (4, 7, None)],
        "partition int, offset bigint, value binary",
    )
    messages_df = kafka_records_to_messages(
        records_df.withColumn("timestamp", F.lit(arrival_time.replace(tzinfo=UTC)))
    )
    assert_rows_equal(
        messages_df.drop("message_id"),
        [(3, 7, arrival_time, "{}"), (4, 7, arrival_time, None)],
    )
    assert messages_df.select("message_id").distinct().count() == 2

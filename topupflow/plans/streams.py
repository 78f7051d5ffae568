"""Streaming plans, each run once over an entire topic.

Each plan starts its job in a new scratch directory, processes all available messages, and returns
the contents of the job's output tables.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from topupflow import storage
from topupflow.batch.dictionary import open_dictionary
from topupflow.operators.provinces import load_dated_dictionary
from topupflow.sources.tables import DataFolder
from topupflow.sources.topic import target_batch_bytes
from topupflow.streaming import (
    counters,
    deadlines,
    landing,
    metrics,
    monitors,
    orders,
    scoring,
)
from topupflow.streaming.intake import CATCH_UP, TriggerConfig
from topupflow.streaming.job import StreamJob


class _RunContext:
    """Inputs and scratch paths for a single job run."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.data = DataFolder(spark, data_dir)
        self._folder = storage.create_scratch_dir(spark, "stream")
        self.output = f"{self._folder}/output"

    def dictionary(self) -> DataFrame:
        return open_dictionary(self.data.table("province_lines"), self.output)

    def to_end(self, job: StreamJob, pace: TriggerConfig = CATCH_UP) -> DataFrame:
        topic = replace(
            self.data.topic, bytes_per_delivery=target_batch_bytes(job.spark)
        )
        checkpoint_dir = f"{self._folder}/progress"
        job.run(topic, checkpoint_dir, pace)
        job.finish(topic, checkpoint_dir)
        return job.read()


def _count(spark: SparkSession, data_dir: str, metric: metrics.Metric) -> DataFrame:
    ctx = _RunContext(spark, data_dir)
    dictionary = ctx.dictionary() if metric.needs_dictionary else None
    return ctx.to_end(counters.CounterJob(spark, ctx.output, [metric], dictionary))


def stream_daily_amount_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the recharged amount per day, first truncating each fee toward zero to whole units."""
    return _count(spark, data_dir, metrics.DAILY_AMOUNT)


def stream_daily_successes_exact_amount(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Count successful recharges per day and sum their amount without truncation."""
    return _count(spark, data_dir, metrics.DAILY_SUCCESSES)


def stream_hourly_success_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count successful recharges per hour; an hour with only failures shows 0."""
    return _count(spark, data_dir, metrics.HOURLY_SUCCESSES)


def stream_hourly_success_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the recharged amount per hour; an hour with only failures shows 0."""
    return _count(spark, data_dir, metrics.HOURLY_AMOUNT)


def stream_hourly_orders_and_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders per hour and sum the amount and duration of the successful ones."""
    return _count(spark, data_dir, metrics.HOURLY_ORDERS)


def stream_province_hour_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed recharges by ``hour--province`` key, omitting keys with no failures."""
    return _count(spark, data_dir, metrics.FAILURES)


def stream_national_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of nationwide totals: notifications, valid orders, successes, failures and amount."""
    return _count(spark, data_dir, metrics.NATIONAL_TOTALS)


def stream_province_success_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the number of reported outcomes and the success rate per province."""
    return _count(spark, data_dir, metrics.PROVINCE_RATES)


def stream_province_success_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest per-batch snapshot of all provinces' success counts, sorted by name."""
    ctx = _RunContext(spark, data_dir)
    return ctx.to_end(counters.ProvinceSnapshotJob(spark, ctx.output, ctx.dictionary()))


def stream_province_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten provinces by number of reported outcomes."""
    ctx = _RunContext(spark, data_dir)
    return ctx.to_end(
        counters.ProvinceLeaderboardJob(spark, ctx.output, ctx.dictionary())
    )


def stream_all_metrics_one_pass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate the five dashboard tables in a single pass over the topic and return their union."""
    ctx = _RunContext(spark, data_dir)
    return ctx.to_end(counters.DashboardJob(spark, ctx.output, ctx.dictionary()))


def stream_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages that the streaming metrics cannot use, each with its first rejection reason."""
    ctx = _RunContext(spark, data_dir)
    return ctx.to_end(landing.DeadLetterJob(spark, ctx.output))


def stream_topic_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the topic as text files partitioned by day and count each day's lines and bytes."""
    ctx = _RunContext(spark, data_dir)
    return ctx.to_end(landing.TopicArchiveJob(spark, ctx.output))


def stream_rate_limited_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drain the topic under the live rate limit and return each batch's offset ranges and counts."""
    ctx = _RunContext(spark, data_dir)
    return ctx.to_end(
        landing.OffsetTrackingJob(spark, ctx.output), TriggerConfig(drain=True)
    )


def stream_orders_per_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages and notifications per two-second arrival window to monitor topic throughput."""
    ctx = _RunContext(spark, data_dir)
    return ctx.to_end(monitors.ThroughputJob(spark, ctx.output))


def stream_hourly_reject_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected messages by arrival hour and rejection reason."""
    ctx = _RunContext(spark, data_dir)
    return ctx.to_end(monitors.RejectCountJob(spark, ctx.output))


def stream_sliding_failure_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag 30-minute sliding windows in which a province's failure rate is at least 50%."""
    ctx = _RunContext(spark, data_dir)
    return ctx.to_end(monitors.FailureAlertJob(spark, ctx.output, ctx.data.dictionary))


def stream_silent_province_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag ten-minute windows in which a province's response rate is at most 50%."""
    ctx = _RunContext(spark, data_dir)
    return ctx.to_end(
        monitors.LowResponseRateAlertJob(spark, ctx.output, ctx.data.dictionary)
    )


def stream_failure_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group failures into bursts by province and failure code, so that each burst raises a single ticket."""
    ctx = _RunContext(spark, data_dir)
    return ctx.to_end(monitors.FailureBurstJob(spark, ctx.output, ctx.data.dictionary))


def stream_approx_hourly_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count notifications per hour, with estimates of distinct orders and tail duration."""
    ctx = _RunContext(spark, data_dir)
    return ctx.to_end(monitors.HourlyHealthJob(spark, ctx.output))


def stream_deduplicated_hourly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly totals after deduplicating redelivered notifications."""
    ctx = _RunContext(spark, data_dir)
    return ctx.to_end(orders.DeduplicatedHourlyTotalsJob(spark, ctx.output))


def stream_warm_start_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap daily province totals from the archive, then add the topic, deduplicating the overlap."""
    ctx = _RunContext(spark, data_dir)
    return ctx.to_end(
        orders.WarmStartTotalsJob(
            spark, ctx.output, ctx.data.dictionary, ctx.data.history
        )
    )


def stream_order_status_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest notification for each order, handling out-of-order arrivals."""
    ctx = _RunContext(spark, data_dir)
    return ctx.to_end(orders.OrderStatusJob(spark, ctx.output, ctx.data.dictionary))


def stream_settled_province_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily province totals, retracting an order's previous contribution when it is corrected."""
    ctx = _RunContext(spark, data_dir)
    return ctx.to_end(
        orders.LatestOrderTotalsJob(spark, ctx.output, ctx.data.dictionary)
    )


def stream_totals_with_renamed_provinces(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Compute daily totals by the province name in effect at each order's start time."""
    ctx = _RunContext(spark, data_dir)
    name_history = load_dated_dictionary(
        ctx.data.table("province_lines"), ctx.data.table("province_updates")
    )
    return ctx.to_end(
        orders.PointInTimeProvinceTotalsJob(spark, ctx.output, name_history)
    )


def stream_request_answer_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each request to its response notification within five minutes, or mark it as timed out."""
    ctx = _RunContext(spark, data_dir)
    return ctx.to_end(deadlines.RequestResponseMatchJob(spark, ctx.output))


def stream_hour_close_with_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finalize each hour's totals ten minutes after it ends and report late arrivals separately."""
    ctx = _RunContext(spark, data_dir)
    return ctx.to_end(deadlines.HourlyFinalizationJob(spark, ctx.output))


def stream_online_failure_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's failure risk from the archive-trained and online models, with its outcome."""
    ctx = _RunContext(spark, data_dir)
    return ctx.to_end(
        scoring.FailureRiskScoringJob(
            spark, ctx.output, ctx.data.dictionary, ctx.data.history
        )
    )

"""Streaming jobs that monitor platform health: throughput, rejects, alerts, failure bursts and approximate metrics."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topupflow.functions import checks, stamps
from topupflow.functions.money import money_sum
from topupflow.functions.sketches import order_sketch
from topupflow.operators.ordered import merge_spans
from topupflow.operators.orders import group_by_order
from topupflow.operators.provinces import with_province
from topupflow.operators.records import (
    validate_records,
    parse_records,
    requests_and_notifications,
    topic_notifications,
)
from topupflow.operators.reuse import cached
from topupflow.sinks.keyed import (
    DailyKeyedTable,
    DaySnapshotTable,
    KeyedTable,
    is_in_periods,
    latest,
    collect_distinct_periods,
    summed,
)
from topupflow.streaming.job import (
    ROCKSDB_STATE_STORE_CONFIG,
    AggregationJob,
    MicroBatchJob,
)


def _get_start_timestamp() -> Column:
    """Return the start time as a non-nullable timestamp, so time windows do not re-evaluate it in a null filter."""
    return stamps.from_millis(F.coalesce("start_ms", F.lit(0)))


class ThroughputJob(MicroBatchJob):
    """Counts messages and notifications per two-second arrival window. Stateless, as each batch writes increments."""

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        schema = (
            "day string, interval_start string, messages bigint, notifications bigint"
        )
        self.table = DailyKeyedTable(
            spark, f"{output}/throughput", schema, summed(["day", "interval_start"])
        )

    def process(self, messages: DataFrame, batch_id: int) -> None:
        increments = (
            parse_records(messages, "payload")
            .groupBy(F.window("arrived_at", "2 seconds"))
            .agg(
                F.count("*").alias("messages"),
                F.count_if(checks.is_notification()).alias("notifications"),
            )
            .withColumn(
                "interval_start",
                stamps.format_time(F.col("window.start"), stamps.SECOND),
            )
            .withColumn("day", stamps.period_key(stamps.DAY, "interval_start"))
        )
        self.table.merge(increments, batch_id)

    def read(self) -> DataFrame:
        return self.table.read().drop("day")


class RejectCountJob(AggregationJob):
    """Counts rejected messages by arrival hour and reason, to surface a faulty producer immediately."""

    REASONS = (
        "malformed",
        "no_service",
        "bad_start",
        "bad_end",
        "bad_fee",
        "no_result",
    )

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        count_fields = ", ".join(
            f"{name} bigint" for name in ("messages", *self.REASONS)
        )
        schema = f"arrival_hour string, {count_fields}, reject_rate double"
        self.table = KeyedTable(
            spark, f"{output}/reject_counts", schema, latest(["arrival_hour"])
        )

    def aggregate(self, messages: DataFrame) -> DataFrame:
        return (
            validate_records(messages, "payload", checks.notification_fault())
            .groupBy(F.window("arrived_at", "1 hour"))
            .agg(
                F.count("*").alias("messages"),
                *(
                    F.count_if(F.col("reason") == reason).alias(reason)
                    for reason in self.REASONS
                ),
                (F.count("reason") / F.count("*")).alias("reject_rate"),
            )
            .withColumn(
                "arrival_hour", stamps.format_time(F.col("window.start"), stamps.HOUR)
            )
        )


class FailureAlertJob(AggregationJob):
    """Alerts on 30-minute sliding windows in which a province's recharge failure rate is at least ``min_rate``.

    An alert is deleted from the table if later successes bring its window back below the threshold.
    """

    settings = ROCKSDB_STATE_STORE_CONFIG

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        dictionary: DataFrame,
        min_rate: float = 0.5,
        min_failures: int = 2,
    ):
        super().__init__(spark, output)
        self.dictionary = dictionary
        self.table = KeyedTable(
            spark,
            f"{output}/alerts",
            "province string, window_start string, orders bigint, failures bigint, failure_rate double",
            latest(["province", "window_start"]),
            keep=(F.col("failures") >= min_failures)
            & (F.col("failure_rate") >= min_rate),
        )

    def aggregate(self, messages: DataFrame) -> DataFrame:
        return (
            with_province(topic_notifications(messages), self.dictionary)
            .withColumn("started_at", _get_start_timestamp())
            .groupBy("province", F.window("started_at", "30 minutes", "10 minutes"))
            .agg(
                F.count("*").alias("orders"),
                F.count_if(~F.col("success")).alias("failures"),
            )
            .withColumns(
                {
                    "window_start": stamps.format_time(
                        F.col("window.start"), stamps.MINUTE
                    ),
                    "failure_rate": F.col("failures") / F.col("orders"),
                }
            )
        )


class LowResponseRateAlertJob(AggregationJob):
    """Alerts on ten-minute slots in which a province's response rate is at most ``max_response_rate``.

    A gateway that is down may report no failures at all, so the failure rate would miss the outage. Each order is
    counted once, by its start slot and the province of its first request, and is answered once it has a valid
    notification. Late responses therefore clear the alert, and duplicate messages have no effect.
    """

    settings = ROCKSDB_STATE_STORE_CONFIG
    needs_order = True

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        dictionary: DataFrame,
        max_response_rate: float = 0.5,
        min_requests: int = 2,
    ):
        super().__init__(spark, output)
        self.dictionary = dictionary
        self.is_silent = (F.col("requests") >= min_requests) & (
            F.col("answers") <= max_response_rate * F.col("requests")
        )
        schema = "day string, province string, slot_start string, requests bigint, answers bigint"
        self.table = DailyKeyedTable(
            spark,
            f"{output}/answered_orders",
            schema,
            summed(["day", "province", "slot_start"]),
        )

    def aggregate(self, messages: DataFrame) -> DataFrame:
        """Return the orders updated in a batch, flagging those that became requested or answered in that batch."""
        is_response = F.col("is_answer")
        batch_time = F.col("batch_time")
        events = requests_and_notifications(parse_records(messages, "payload"))
        orders = group_by_order(
            events.withColumn("batch_time", F.current_timestamp())
        ).agg(
            F.min(
                F.when(
                    ~is_response,
                    F.struct(batch_time, "arrived_at", "message_id", "province_code"),
                )
            ).alias("request"),
            F.min(F.when(is_response, batch_time)).alias("answered"),
            F.max(batch_time).alias("now"),
        )
        request_batch_time = F.col("request.batch_time")
        current_batch_time = F.col("now")
        return orders.filter(F.col("request").isNotNull()).select(
            "request_id",
            "request.province_code",
            (request_batch_time == current_batch_time).alias("is_requested"),
            (
                F.col("answered").isNotNull()
                & (F.greatest(request_batch_time, "answered") == current_batch_time)
            ).alias("is_answered"),
        )

    def changes(self, updates: DataFrame) -> DataFrame:
        slot_start = F.rpad(stamps.period_key(stamps.MINUTE - 1), stamps.MINUTE, "0")
        return (
            with_province(updates, self.dictionary)
            .groupBy(
                stamps.period_key(stamps.DAY).alias("day"),
                "province",
                slot_start.alias("slot_start"),
            )
            .agg(
                F.count_if("is_requested").alias("requests"),
                F.count_if("is_answered").alias("answers"),
            )
        )

    def read(self) -> DataFrame:
        return self.table.read().filter(self.is_silent).drop("day")


class HourlyHealthJob(AggregationJob):
    """Computes the approximate distinct order count and p95 duration per hour, using sketches of bounded size."""

    # Merging quantile summaries across batches loses some accuracy, so this is set far higher than otherwise needed.
    QUANTILE_ACCURACY = 1000

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        schema = "hour string, notifications bigint, orders bigint, p95_ms bigint"
        self.table = KeyedTable(
            spark, f"{output}/hourly_health", schema, latest(["hour"])
        )

    def aggregate(self, messages: DataFrame) -> DataFrame:
        return (
            topic_notifications(messages)
            .groupBy("hour")
            .agg(
                F.count("*").alias("notifications"),
                F.hll_sketch_estimate(order_sketch()).alias("orders"),
                F.percentile_approx("duration_ms", 0.95, self.QUANTILE_ACCURACY).alias(
                    "p95_ms"
                ),
            )
        )


def _explode_span_days(margin_ms: int = 0) -> Column:
    """Explode a span into one row per day from ``first_ms - margin_ms`` to ``last_ms + margin_ms``."""
    bounds = (F.col("first_ms") - margin_ms, F.col("last_ms") + margin_ms)
    day_indices = F.sequence(
        *(stamps.time_bucket_index(bound, stamps.DAY_MS) for bound in bounds)
    )
    return F.explode(
        F.transform(
            day_indices,
            lambda day: stamps.format_millis(day * stamps.DAY_MS, stamps.DAY),
        )
    )


class FailureBurstJob(MicroBatchJob):
    """Sessionizes failures by province and result code into ``bursts`` of two or more, at most ``gap_minutes`` apart.

    ``spans`` also retains single failures, since a late-arriving failure may merge with them. Each span is stored
    under every day it covers, so a batch finds merge candidates in its own day partitions and overwrites only
    the days those spans cover. Session windows would require a watermark and drop events that arrive days late.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        dictionary: DataFrame,
        gap_minutes: int = 5,
    ):
        super().__init__(spark, output)
        self.dictionary = dictionary
        self.gap_ms = gap_minutes * stamps.MINUTE_MS
        schema_template = "province string, result_code string, {}, failures bigint, failed_fees double, day string"
        self.spans = DaySnapshotTable(
            spark,
            f"{output}/spans",
            schema_template.format("first_ms bigint, last_ms bigint"),
        )
        self.bursts = DaySnapshotTable(
            spark,
            f"{output}/bursts",
            schema_template.format("first_start string, last_start string"),
        )

    def _unite(self, spans: DataFrame) -> DataFrame:
        agg_exprs = [
            F.sum("failures").alias("failures"),
            money_sum("failed_fees").alias("failed_fees"),
        ]
        return merge_spans(spans, ["province", "result_code"], self.gap_ms, agg_exprs)

    def process(self, messages: DataFrame, batch_id: int) -> None:
        failures = with_province(
            topic_notifications(messages).filter(~F.col("success")), self.dictionary
        ).select(
            "province",
            F.col("bussiness_rst").alias("result_code"),
            F.col("start_ms").alias("first_ms"),
            F.col("start_ms").alias("last_ms"),
            F.lit(1).alias("failures"),
            F.col("fee").alias("failed_fees"),
        )
        with cached(self._unite(failures)) as new_spans:
            candidate_days = collect_distinct_periods(
                new_spans, _explode_span_days(self.gap_ms)
            )
            affected_days = candidate_days | collect_distinct_periods(
                self.spans.read(candidate_days, before=batch_id), _explode_span_days()
            )
            merged_spans = self._unite(
                self.spans.read(affected_days, before=batch_id)
                .drop("day")
                .distinct()
                .unionByName(new_spans)
            )
            self.spans.replace_days(
                merged_spans.withColumn("day", _explode_span_days()).filter(
                    is_in_periods("day", affected_days)
                ),
                affected_days,
                batch_id,
            )
        bound_columns = {
            f"{bound}_start": stamps.format_millis(F.col(f"{bound}_ms"))
            for bound in ("first", "last")
        }
        burst_spans = (
            self.spans.read(affected_days, before=batch_id + 1)
            .filter(F.col("failures") >= 2)
            .withColumns(bound_columns)
        )
        self.bursts.replace_days(
            burst_spans.filter(F.col("first_start").startswith(F.col("day"))),
            affected_days,
            batch_id,
        )

    def read(self) -> DataFrame:
        return self.bursts.read().drop("day")

"""Stateful jobs that track orders so that duplicate or corrected notifications are not double-counted."""

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topupflow.functions import checks, stamps
from topupflow.functions.money import money_sum
from topupflow.operators.joins import null_safe_join
from topupflow.operators.parallel import run_concurrently
from topupflow.operators.provinces import with_province, with_province_at_start
from topupflow.operators.records import topic_notifications, valid_notifications
from topupflow.operators.reuse import cached
from topupflow.operators.totals import merge_totals, aggregate_outcomes
from topupflow.sinks.keyed import (
    DailyKeyedTable,
    KeyedTable,
    is_in_periods,
    latest,
    collect_distinct_periods,
    summed,
)
from topupflow.sinks.tables import AppendTable
from topupflow.streaming.job import (
    ROCKSDB_STATE_STORE_CONFIG,
    AggregationJob,
    MicroBatchJob,
)


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Deduplicate a stream in update mode, emitting each distinct row in the batch where it first occurs.

    ``dropDuplicates`` would shuffle every duplicate of a row to one task, whereas an aggregation combines
    them map-side. A row is new if all its occurrences have the same batch timestamp.
    """
    grouped = stream.withColumn("_batch_time", F.current_timestamp()).groupBy(
        *stream.columns
    )
    return (
        grouped.agg((F.min("_batch_time") == F.max("_batch_time")).alias("_new"))
        .filter("_new")
        .drop("_new")
    )


def _get_latest_notification(*columns: str) -> Column:
    """Return an aggregate selecting ``columns`` from the latest notification by end time, then highest message ID."""
    return F.max(
        F.struct(
            F.col("receive_notify_time").alias("end_stamp"), "message_id", *columns
        )
    )


class DeduplicatedHourlyTotalsJob(AggregationJob):
    """Computes hourly totals over deduplicated notifications, regardless of how far apart duplicates arrive."""

    settings = ROCKSDB_STATE_STORE_CONFIG

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        schema = "hour string, notifications bigint, successes bigint, amount double"
        self.table = KeyedTable(
            spark, f"{output}/hourly_totals", schema, summed(["hour"])
        )

    def aggregate(self, messages: DataFrame) -> DataFrame:
        dedup_keys = ["request_id", "receive_notify_time", "bussiness_rst", "fee"]
        return deduplicate_stream(topic_notifications(messages).select(*dedup_keys))

    def changes(self, updates: DataFrame) -> DataFrame:
        return updates.groupBy(stamps.period_key(stamps.HOUR).alias("hour")).agg(
            F.count("*").alias("notifications"),
            F.count_if(checks.is_success()).alias("successes"),
            money_sum(F.when(checks.is_success(), F.col("fee"))).alias("amount"),
        )


class WarmStartTotalsJob(AggregationJob):
    """Bootstraps daily province totals from the archive and updates them from the topic, deduplicating the overlap.

    The archive is written as batch 0 of the table, and streaming batches follow it. Archived notifications are
    partitioned by day and sorted by minute, so a batch reads only overlapping minutes (none once past the archive).
    """

    settings = ROCKSDB_STATE_STORE_CONFIG

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        dictionary: DataFrame,
        history: DataFrame,
    ):
        super().__init__(spark, output)
        self.dictionary = dictionary
        self.history = history
        self.archived = AppendTable(
            spark,
            f"{output}/archived",
            "request_id string, day string, minute string, receive_notify_time string, bussiness_rst string, "
            "province_code string, fee double",
        )
        schema = "day string, province string, notifications bigint, from_topic bigint, amount double"
        self.table = KeyedTable(
            spark, f"{output}/daily_totals", schema, summed(["day", "province"])
        )

    def prepare(self) -> None:
        archived = (
            valid_notifications(self.history).select(*self.archived.columns).distinct()
        )
        self.archived.append(
            archived.hint("rebalance", "day").sortWithinPartitions("day", "minute"),
            0,
            ["day"],
        )
        self.table.merge(self._totals(self._archive, from_topic=False), 0)

    @cached_property
    def _archive(self) -> DataFrame:
        """The archived notifications. The files are immutable, so they are listed only once."""
        return self.archived.read()

    def _totals(self, notifications: DataFrame, from_topic: bool) -> DataFrame:
        return (
            with_province(notifications, self.dictionary)
            .groupBy("day", "province")
            .agg(
                F.count("*").alias("notifications"),
                F.count_if(F.lit(from_topic)).alias("from_topic"),
                money_sum(F.when(checks.is_success(), F.col("fee"))).alias("amount"),
            )
        )

    def aggregate(self, messages: DataFrame) -> DataFrame:
        return deduplicate_stream(
            topic_notifications(messages).select(*self.archived.columns)
        )

    def changes(self, updates: DataFrame) -> DataFrame:
        # Semi-join the archive to the batch's notifications first to avoid shuffling it in the anti-join.
        join_keys = self.archived.columns
        minutes = collect_distinct_periods(updates, "minute")
        overlap_filter = is_in_periods(
            "day", {minute[: stamps.DAY] for minute in minutes}
        ) & is_in_periods("minute", minutes)
        duplicates = null_safe_join(
            self._archive.filter(overlap_filter), updates, join_keys, "left_semi"
        )
        return self._totals(
            null_safe_join(updates, duplicates, join_keys, "left_anti"), from_topic=True
        )

    def _store(self, updates: DataFrame, batch_id: int) -> None:
        with cached(updates):
            super()._store(updates, batch_id + 1)


class OrderStatusJob(AggregationJob):
    """Upserts the latest notification for each order; an older, out-of-order notification never overwrites it."""

    settings = ROCKSDB_STATE_STORE_CONFIG

    def __init__(self, spark: SparkSession, output: str, dictionary: DataFrame):
        super().__init__(spark, output)
        self.dictionary = dictionary
        schema = (
            "day string, request_id string, message_id bigint, end_stamp string, result_code string, fee double, "
            "province string, notifications bigint"
        )
        self.table = DailyKeyedTable(
            spark, f"{output}/order_status", schema, latest(["day", "request_id"])
        )

    def aggregate(self, messages: DataFrame) -> DataFrame:
        notifications = topic_notifications(messages).withColumnRenamed(
            "bussiness_rst", "result_code"
        )
        orders = notifications.groupBy("request_id").agg(
            _get_latest_notification("result_code", "fee", "province_code").alias(
                "latest"
            ),
            F.count("*").alias("notifications"),
        )
        day = stamps.period_key(stamps.DAY).alias("day")
        return with_province(
            orders.select(day, "request_id", "latest.*", "notifications"),
            self.dictionary,
        )

    def read(self) -> DataFrame:
        return self.table.read().drop("day")


class LatestOrderTotalsJob(MicroBatchJob):
    """Computes daily province totals, counting each order once based on its latest notification.

    A correction retracts the order's previous contribution. This requires its previous state, which a
    streaming aggregation does not expose, so orders are persisted in a table. Each batch reads
    only the minutes in which its orders started.
    """

    _STATE = ("end_stamp", "message_id", "province", "successes", "amount")

    def __init__(self, spark: SparkSession, output: str, dictionary: DataFrame):
        super().__init__(spark, output)
        self.dictionary = dictionary
        self.orders = DailyKeyedTable(
            spark,
            f"{output}/orders",
            "request_id string, day string, minute string, end_stamp string, message_id bigint, province string, "
            "successes bigint, amount double",
            latest(["day", "minute", "request_id"]),
        )
        self.totals = KeyedTable(
            spark,
            f"{output}/settled_totals",
            "day string, province string, orders bigint, successes bigint, amount double",
            summed(["day", "province"]),
            keep=F.col("orders") > 0,
        )

    def process(self, messages: DataFrame, batch_id: int) -> None:
        notifications = with_province(topic_notifications(messages), self.dictionary)
        incoming_orders = (
            notifications.withColumn("successes", F.col("success").cast("bigint"))
            .groupBy("day", "minute", "request_id")
            .agg(
                _get_latest_notification("province", "successes", "amount").alias("new")
            )
        )
        with cached(incoming_orders):
            existing_orders = self.orders.look_up(
                incoming_orders.select("minute", "request_id"), before=batch_id
            )
            previous_state = existing_orders.select(
                "request_id", F.struct(*self._STATE).alias("old")
            )
            changed_orders = incoming_orders.join(
                previous_state, "request_id", "left"
            ).filter("old IS NULL OR new > old")
            run_concurrently(
                self.spark,
                lambda: self.orders.merge(
                    changed_orders.select("request_id", "day", "minute", "new.*"),
                    batch_id,
                ),
                lambda: self.totals.merge(self._increments(changed_orders), batch_id),
            )

    @staticmethod
    def _increments(changed_orders: DataFrame) -> DataFrame:
        signed_states = F.explode(
            F.create_map(F.lit(1), "new", F.lit(-1), "old")
        ).alias("orders", "state")
        changelog = changed_orders.select("day", signed_states).filter(
            F.col("state").isNotNull()
        )
        delta_columns = {
            name: F.col(f"state.{name}") * F.col("orders")
            for name in ("successes", "amount")
        }
        return merge_totals(
            changelog.withColumns(delta_columns),
            ["day", "state.province"],
            ["orders", *delta_columns],
        )

    def read(self) -> DataFrame:
        return self.totals.read()


class PointInTimeProvinceTotalsJob(AggregationJob):
    """Computes daily totals by province, using the province name as of each order's start time."""

    def __init__(self, spark: SparkSession, output: str, dated_dictionary: DataFrame):
        super().__init__(spark, output)
        self.dated_dictionary = dated_dictionary
        schema = "day string, province string, orders bigint, amount double"
        self.table = KeyedTable(
            spark, f"{output}/daily_totals", schema, latest(["day", "province"])
        )

    def aggregate(self, messages: DataFrame) -> DataFrame:
        enriched = with_province_at_start(
            topic_notifications(messages), self.dated_dictionary
        )
        return aggregate_outcomes(enriched, "day", "province").select(
            *self.table.columns
        )

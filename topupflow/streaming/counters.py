"""Jobs that maintain running metrics and quarantine invalid messages."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from topupflow.functions import checks, keys, stamps
from topupflow.operators.joins import null_safe_join
from topupflow.operators.ordered import with_global_row_number
from topupflow.operators.parallel import run_concurrently
from topupflow.operators.provinces import with_province
from topupflow.operators.records import validate_records, with_facts
from topupflow.operators.reuse import cached
from topupflow.operators.tally import tally
from topupflow.operators.totals import merge_totals
from topupflow.sinks.databases import Database
from topupflow.sinks.keyed import (
    KeyedTable,
    SnapshotTable,
    TimeKeyedTable,
    collect_distinct_periods,
)
from topupflow.sinks.tables import DatedAppendTable
from topupflow.streaming import metrics
from topupflow.streaming.job import MicroBatchJob
from topupflow.streaming.metrics import Metric

QUARANTINE_SCHEMA = "message_id bigint, shard bigint, shard_offset bigint, reason string, payload string"


def _create_metric_table(
    spark: SparkSession, path: str, metric: Metric
) -> KeyedTable | TimeKeyedTable:
    if metric.is_hourly:
        return TimeKeyedTable(
            spark,
            path,
            metric.schema,
            metric.combine,
            stamps.period_key(stamps.DAY, metric.keys[0]),
        )
    return KeyedTable(spark, path, metric.schema, metric.combine)


class CounterJob(MicroBatchJob):
    """Maintains one table per metric in a single pass over the topic, optionally mirrored to a database.

    Each batch is pre-aggregated by hour and province code before any shuffle, then added to the stored
    totals. Keys never expire, so late messages are always counted in the correct hour.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        tracked_metrics: Sequence[Metric],
        dictionary: DataFrame | None = None,
        database: Database | None = None,
    ):
        super().__init__(spark, output)
        if dictionary is None and any(
            metric.needs_dictionary for metric in tracked_metrics
        ):
            raise ValueError("metrics by province need the province dictionary")
        self.metrics = tracked_metrics
        self.dictionary = dictionary
        self.database = database
        self.tables = {
            metric.name: _create_metric_table(spark, f"{output}/{metric.name}", metric)
            for metric in tracked_metrics
        }
        self.quarantine = DatedAppendTable(
            spark, f"{output}/quarantine", QUARANTINE_SCHEMA
        )
        self.batch_counts = DatedAppendTable(
            spark, f"{output}/batch_counts", "notifications bigint"
        )

    def process(self, messages: DataFrame, batch_id: int) -> None:
        strict = any(metric.needs_valid_notifications for metric in self.metrics)
        validated = validate_records(
            messages,
            "payload",
            checks.notification_fault() if strict else checks.outcome_fault(),
        )
        notifications = with_facts(
            validated.filter(F.col("service_name").isNull() | checks.is_notification())
        )
        group_cols = ["hour"] * strict + ["province_code"] * (
            self.dictionary is not None
        )
        sum_cols = {"notifications"}.union(
            *({metric.listed_if, *metric.sums.values()} for metric in self.metrics)
        )
        measures = [
            measure.alias(name)
            for name, measure in metrics.measures().items()
            if name in sum_cols
        ]
        raw_cols = [column for column in self.quarantine.columns if column != "reason"]
        with tally(notifications, group_cols, measures, raw_cols) as (totals, rejects):
            normalized = (
                totals.withColumn(
                    "hour", F.when(F.col("reason").isNull(), F.col("hour"))
                )
                if strict
                else totals
            )
            summary = self._with_keys(
                merge_totals(normalized, group_cols, sorted(sum_cols))
            )
            run_concurrently(
                self.spark,
                partial(self.quarantine.append, rejects, batch_id),
                partial(self._count, summary, batch_id),
            )

    def _count(self, summary: DataFrame, batch_id: int) -> None:
        """Add a batch's totals to all tables. The totals are cached so that no table rescans the rejected rows."""
        with cached(summary):
            days = (
                collect_distinct_periods(summary)
                if any(metric.is_hourly for metric in self.metrics)
                else set()
            )
            run_concurrently(
                self.spark,
                lambda: self.batch_counts.append(
                    merge_totals(summary, [], ["notifications"]), batch_id
                ),
                *(
                    partial(self._add, metric, summary, days, batch_id)
                    for metric in self.metrics
                ),
            )

    def _with_keys(self, totals: DataFrame) -> DataFrame:
        if "hour" in totals.columns:
            totals = totals.withColumn("day", stamps.period_key(stamps.DAY, "hour"))
        if self.dictionary is not None:
            totals = with_province(totals, self.dictionary)
        if {"hour", "province"} <= set(totals.columns):
            totals = totals.withColumn("row_key", keys.hour_province_key())
        return totals

    def _add(
        self, metric: Metric, summary: DataFrame, days: set[str], batch_id: int
    ) -> None:
        table = self.tables[metric.name]
        merge = partial(table.merge, days=days) if metric.is_hourly else table.merge
        merge(metric.increments(summary), batch_id)
        if self.database:
            self.database.upsert(
                self._changed(metric, summary, days), metric.name, metric.keys
            )

    def _changed(self, metric: Metric, summary: DataFrame, days: set[str]) -> DataFrame:
        """Return the stored totals for the keys updated by a batch."""
        table = self.tables[metric.name]
        stored_totals = table.read(days) if metric.is_hourly else table.read()
        if not metric.keys:
            return stored_totals
        return null_safe_join(
            stored_totals,
            metric.increments(summary).select(*metric.keys),
            metric.keys,
            "left_semi",
        )

    def read(self) -> DataFrame:
        """Read the first metric's table. The others are available through ``tables``."""
        return self.tables[self.metrics[0].name].read()


class DashboardJob(CounterJob):
    """Maintains the five dashboard tables. A batch is complete only once it is committed to all of them."""

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        dictionary: DataFrame,
        database: Database | None = None,
    ):
        super().__init__(spark, output, metrics.DASHBOARD_METRICS, dictionary, database)

    def read(self) -> DataFrame:
        """Union the five tables as ``metric``, ``row_key`` and ``total``, as of the last batch committed to all."""
        next_batch_id = min(table.next_batch() for table in self.tables.values())

        def read_metric(metric: Metric) -> DataFrame:
            (key_col,), (total_col,) = metric.keys, metric.sums
            row_key = keys.province_label() if key_col == "province" else F.col(key_col)
            df = self.tables[metric.name].read(before=next_batch_id)
            return df.select(
                F.lit(metric.name), row_key, F.col(total_col).cast("double")
            )

        df = reduce(DataFrame.union, map(read_metric, self.metrics)).toDF(
            "metric", "row_key", "total"
        )
        return df.groupBy("metric", "row_key").agg(F.sum("total").alias("total"))


class ProvinceSnapshotJob(CounterJob):
    """Appends a snapshot of running success counts, sorted by province, to ``table_name`` after every batch."""

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        dictionary: DataFrame,
        database: Database | None = None,
        table_name: str = "province_snapshots",
    ):
        super().__init__(
            spark, output, [metrics.PROVINCE_SUCCESSES], dictionary, database
        )
        self.table_name = table_name
        self.snapshots = DatedAppendTable(
            spark,
            f"{output}/{table_name}",
            "province string, successes bigint, place int",
        )

    def process(self, messages: DataFrame, batch_id: int) -> None:
        super().process(messages, batch_id)
        counts = self.tables[metrics.PROVINCE_SUCCESSES.name].read(before=batch_id + 1)
        self.snapshots.append(with_global_row_number(counts, "province"), batch_id)
        if self.database:
            self.database.upsert(
                self.snapshots.read_labelled([batch_id]),
                self.table_name,
                ["batch", "place"],
            )

    def read(self) -> DataFrame:
        """Return the latest snapshot."""
        return self.snapshots.read_last()


class ProvinceLeaderboardJob(CounterJob):
    """Ranks the top provinces by order count. Provinces that drop out keep their counts and can re-enter."""

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        dictionary: DataFrame,
        database: Database | None = None,
        places: int = 10,
    ):
        super().__init__(spark, output, [metrics.PROVINCE_RATES], dictionary, database)
        self.places = places
        schema = "place int, province string, orders bigint, successes bigint"
        self.board = SnapshotTable(spark, f"{output}/province_board", schema)

    def process(self, messages: DataFrame, batch_id: int) -> None:
        super().process(messages, batch_id)
        order_by = [F.desc("orders"), "province"]
        top_n = (
            self.tables[metrics.PROVINCE_RATES.name]
            .read(before=batch_id + 1)
            .orderBy(*order_by)
            .limit(self.places)
        )
        self.board.replace(
            top_n.withColumn("place", F.row_number().over(Window.orderBy(*order_by))),
            batch_id,
        )
        if self.database:
            self.database.upsert(self.board.read(), "province_board", ["place"])

    def read(self) -> DataFrame:
        return self.board.read()

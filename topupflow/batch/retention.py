"""Expire old raw records from a stored archive, preserving their totals and all pending orders."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from topupflow.functions import checks, stamps
from topupflow.functions.money import parse_fee, money_sum
from topupflow.operators.provinces import with_province
from topupflow.operators.reuse import cached
from topupflow.operators.skew import salted_join
from topupflow.operators.totals import merge_totals
from topupflow.sinks.journal import Journal
from topupflow.sinks.keyed import (
    DaySnapshotTable,
    is_in_periods,
    collect_distinct_periods,
)
from topupflow.sinks.tables import AppendTable
from topupflow.sources.tables import SCHEMAS


def _is_before_cutoff(cutoff: datetime) -> Column:
    return F.col("logged_at") < stamps.timestamp_ntz_literal(cutoff)


def _sum_successful_fees() -> Column:
    return money_sum(
        F.when(
            checks.is_valid_notification() & checks.is_success(),
            parse_fee(F.col("chargefee")),
        )
    )


def _summarize_expiry_candidates(records: DataFrame, cutoff: datetime) -> DataFrame:
    """Aggregate pre-cutoff rows into ``count`` and ``amount``: per order if ``held``, else per day and province code.

    An order is held if it has a row at or after the cutoff, or a request with no response. Map-side aggregation
    limits skew: a repeatedly redelivered ID contributes only one row per day and province code to the window.
    """
    old_date = F.when(_is_before_cutoff(cutoff), F.col("logged_at").cast("date"))
    # Null for rows that are neither a valid notification nor a valid request.
    is_pending = F.when(checks.is_valid_notification(), False).when(
        checks.is_request() & checks.has_start(), True
    )
    partial_totals = records.groupBy(
        "request_id", old_date.alias("old_date"), "province_code"
    ).agg(
        F.count("*").alias("count"),
        _sum_successful_fees().alias("amount"),
        F.bool_and(is_pending).alias("waits"),
    )
    # The hash is redundant in the partition key, but lets the sort distinguish IDs without string comparisons.
    order_window = Window.partitionBy(F.xxhash64("request_id"), "request_id")
    is_recent = F.col("old_date").isNull()
    is_held = F.col("held")
    should_retain = F.bool_or(is_recent).over(order_window) | F.bool_and("waits").over(
        order_window
    ).eqNullSafe(True)
    flagged_df = partial_totals.repartition("request_id").withColumn(
        "held", F.col("request_id").isNotNull() & should_retain
    )
    grouped = flagged_df.filter(~is_recent).groupBy(
        "held",
        F.when(is_held, F.col("request_id")).alias("request_id"),
        F.when(~is_held, F.col("old_date")).alias("day"),
        F.when(~is_held, F.col("province_code")).alias("province_code"),
    )
    totals = grouped.agg(
        F.sum("count").alias("count"), money_sum("amount").alias("amount")
    )
    return totals.withColumn("day", stamps.format_time(F.col("day"), stamps.DAY))


def _get_retained_orders(expiry_summary: DataFrame) -> DataFrame:
    """Return the request IDs exempt from expiry, each with its ``count`` of pre-cutoff rows."""
    return expiry_summary.filter("held").select("request_id", "count")


class RetainedArchive:
    """An archive copy partitioned by log ``day`` in ``records``, with totals for deleted rows in ``expired``."""

    def __init__(self, spark: SparkSession, path: str):
        schema = f"{SCHEMAS['recharge_history']}, day string"
        self.records = DaySnapshotTable(
            spark, f"{path}/records", schema, folder_per_day=True
        )
        self.expired = AppendTable(
            spark,
            f"{path}/expired_totals",
            "day string, province string, expired bigint, expired_amount double",
        )
        self._expiries = Journal(spark, f"{path}/expiries")

    def store(self, history: DataFrame) -> None:
        """Add the day partitions missing from the archive. ``history`` must contain all records for those days."""
        dated_df = history.withColumn(
            "day", stamps.format_time(F.col("logged_at").cast("date"), stamps.DAY)
        )
        if self._interrupted():
            raise ValueError("an expiry was interrupted; run it again first")
        if (
            new_days := collect_distinct_periods(dated_df)
            - self.records.newest().keys()
        ):
            self.records.replace_days(
                dated_df.filter(is_in_periods("day", new_days)).hint(
                    "rebalance", "day"
                ),
                new_days,
                self.records.next_batch(),
            )

    def expire(self, cutoff: datetime, dictionary: DataFrame) -> list[str]:
        """Delete rows logged before ``cutoff`` unless their order is held. Only affected partitions are rewritten.

        Totals are written before rows are deleted, and any interrupted run is completed first, so nothing is
        lost or double-counted. Day directories replaced by this run are deleted here. Returns those replaced
        by earlier runs, which are no longer visible to readers and are left for the caller to delete.
        """
        if interrupted_run := self._interrupted():
            self._remove(datetime.fromisoformat(interrupted_run["cutoff"]), dictionary)
        self._expiries.append(
            cutoff=cutoff.isoformat(), batch=self.records.next_batch()
        )
        self._remove(cutoff, dictionary)
        return self.records.discard_replaced_days()

    def _interrupted(self) -> dict | None:
        last_entry = self._expiries.last()
        return (
            last_entry
            if last_entry and last_entry["batch"] == self.records.next_batch()
            else None
        )

    def _remove(self, cutoff: datetime, dictionary: DataFrame) -> None:
        batch_id = self.records.next_batch()
        stored_df = self.records.read()
        is_old = _is_before_cutoff(cutoff)
        with cached(_summarize_expiry_candidates(stored_df, cutoff)) as expiry_summary:
            expired_groups = with_province(
                expiry_summary.filter("NOT held"), dictionary
            ).groupBy("day", "province")
            totals = expired_groups.agg(
                F.sum("count").alias("expired"),
                money_sum("amount").alias("expired_amount"),
            )
            self.expired.append(totals, batch_id)
            affected_days = collect_distinct_periods(self.expired.read([batch_id]))
            affected_df = stored_df.filter(is_in_periods("day", affected_days))
            held_df = salted_join(
                affected_df.filter(is_old),
                _get_retained_orders(expiry_summary),
                "request_id",
            ).drop("count")
            # Only the cutoff day can contain both old and recent rows; filtering on it avoids rescanning the others.
            recent_df = affected_df.filter(
                (
                    F.col("day")
                    == stamps.format_time(
                        stamps.timestamp_ntz_literal(cutoff), stamps.DAY
                    )
                )
                & ~is_old
            )
            self.records.replace_days(
                held_df.unionByName(recent_df).hint("rebalance", "day"),
                affected_days,
                batch_id,
            )

    def inventory(self, cutoff: datetime, dictionary: DataFrame) -> DataFrame:
        """Return retained and expired totals per log day and province. ``held`` counts retained pre-cutoff rows."""
        retained_groups = with_province(self.records.read(), dictionary).groupBy(
            "day", "province"
        )
        retained_totals = retained_groups.agg(
            F.count("*").alias("kept"),
            F.count_if(_is_before_cutoff(cutoff)).alias("held"),
            _sum_successful_fees().alias("kept_amount"),
        )
        expired_totals = self.expired.read(
            self.expired.batches(before=self.records.next_batch())
        )
        combined = retained_totals.unionByName(
            expired_totals, allowMissingColumns=True
        ).withColumnRenamed("day", "logged_day")
        return merge_totals(
            combined,
            ["logged_day", "province"],
            ["kept", "held", "expired", "kept_amount", "expired_amount"],
        )

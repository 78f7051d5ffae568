"""Incremental province-hour totals, where a load is the set of log lines that landed on one date."""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topupflow.functions import stamps
from topupflow.functions.money import money_sum
from topupflow.operators.provinces import with_province
from topupflow.operators.records import countable_records, parse_records
from topupflow.operators.reuse import materialize
from topupflow.operators.totals import merge_totals, aggregate_outcomes
from topupflow.sinks.journal import Journal
from topupflow.sinks.keyed import TimeKeyedTable, summed

_SCHEMA = "province string, hour string, orders bigint, amount double, loads bigint, first_load string, last_load string"


def _aggregate_loads(rows: DataFrame) -> DataFrame:
    return rows.groupBy("province", "hour").agg(
        F.sum("orders").alias("orders"),
        money_sum("amount").alias("amount"),
        F.sum("loads").alias("loads"),
        F.min("first_load").alias("first_load"),
        F.max("last_load").alias("last_load"),
    )


def _partition_day() -> Column:
    """Return a total's day partition, or "unknown" if invalid, since a countable record's hour may be any text."""
    day = stamps.period_key(stamps.DAY, "hour")
    return F.when(stamps.is_stamp(F.rpad(day, stamps.STAMP, "0")), day).otherwise(
        "unknown"
    )


class ProvinceHourTotals:
    """Maintain the ``totals`` table and record each merged load's date and record count in ``applied_loads``.

    With ``growing_files``, every line in a file takes the file's modification time as its landing time, as in a
    directory of log files. ``given`` then tracks each file's previous contribution, and only the delta is merged.
    """

    _FILE_KEYS = ("file_name", "province", "hour")

    def __init__(self, spark: SparkSession, output: str, growing_files: bool = False):
        self.totals = TimeKeyedTable(
            spark, f"{output}/totals", _SCHEMA, _aggregate_loads, _partition_day()
        )
        self.applied_loads = Journal(spark, f"{output}/applied_loads")
        self._keys = self._FILE_KEYS if growing_files else self._FILE_KEYS[1:]
        file_schema = "file_name string, province string, hour string, orders bigint, amount double"
        self.given = TimeKeyedTable(
            spark,
            f"{output}/given",
            file_schema,
            summed(self._FILE_KEYS),
            _partition_day(),
        )
        self.growing_files = growing_files

    def merge_new_loads(
        self, log_lines: DataFrame, province_dim: DataFrame, before: date | None = None
    ) -> list[date]:
        """Merge loads newer than the last applied load in date order, and return their dates.

        Each load is applied once, so loads on or after ``before`` (default: today, UTC) are deferred while their lines
        are still arriving. Older lines are filtered out at the scan, and all new loads are parsed in one pass.
        The batch ID is derived from the load date, so if a run stops between merging and journaling a load,
        the next run journals it without merging it again.
        """
        landed_at = F.col("landed_at")
        log_lines = log_lines.filter(
            landed_at < stamps.timestamp_ntz_literal(before or datetime.now(UTC).date())
        )
        if last_load := self.applied_loads.last():
            log_lines = log_lines.filter(
                landed_at
                >= stamps.timestamp_ntz_literal(
                    date.fromisoformat(last_load["load"]) + timedelta(days=1)
                )
            )
        records = with_province(
            countable_records(parse_records(log_lines, "line")), province_dim
        )
        pending = materialize(
            aggregate_outcomes(
                records, landed_at.cast("date").alias("landed"), *self._keys
            )
        )
        loads = sorted(
            pending.groupBy("landed")
            .agg(F.collect_set(_partition_day()), F.sum("orders"))
            .collect()
        )
        for load_date, affected_days, orders in loads:
            increments = pending.filter(F.col("landed") == load_date).select(
                *self._keys, "orders", "amount"
            )
            if self.growing_files:
                increments = self._growth(
                    increments, affected_days, load_date.toordinal()
                )
                orders = merge_totals(increments, [], ["orders"]).first().orders
            load_id = F.lit(f"{load_date:%Y%m%d}")
            updates = increments.withColumns(
                {
                    "loads": F.lit(1).cast("bigint"),
                    "first_load": load_id,
                    "last_load": load_id,
                }
            )
            self.totals.merge(updates, load_date.toordinal(), affected_days)
            self.applied_loads.append(load=load_date.isoformat(), orders=orders)
        return [load.landed for load in loads]

    def _growth(
        self, file_totals: DataFrame, days: list[str], batch_id: int
    ) -> DataFrame:
        """Merge each changed file's delta into ``given``, and return the deltas summed by province and hour."""
        previous = self.given.read(days, before=batch_id).join(
            file_totals, "file_name", "left_semi"
        )
        negated = previous.withColumns(
            {name: -F.col(name) for name in ("orders", "amount")}
        )
        deltas = merge_totals(
            file_totals.unionByName(negated), self._keys, ["orders", "amount"]
        ).filter("orders > 0")
        self.given.merge(deltas, batch_id, days)
        return merge_totals(deltas, ["province", "hour"], ["orders", "amount"])

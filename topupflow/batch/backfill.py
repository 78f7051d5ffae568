"""Publish daily province totals and backfill them with late-arriving records."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topupflow.functions import stamps
from topupflow.operators.reuse import cached
from topupflow.operators.totals import merge_totals, aggregate_outcomes
from topupflow.sinks.journal import Journal
from topupflow.sinks.tables import AppendTable, DayPartitionedTable, new_run_id

_KEYS = ["day", "province"]
_TOTALS_SCHEMA = "day string, province string, orders bigint, amount double"


class DailyTotals:
    """Order count and amount per day and province, along with the originally published order count.

    Each publication is also stored as an immutable snapshot in a separate table. A backfill reads that snapshot,
    never the partitions it overwrites, so it is idempotent even after a crash between partition writes.
    """

    def __init__(self, spark: SparkSession, output: str):
        self.table = DayPartitionedTable(
            spark,
            f"{output}/daily_totals",
            f"{_TOTALS_SCHEMA}, orders_before bigint, rewritten boolean",
        )
        self._as_published = AppendTable(
            spark, f"{output}/as_published", _TOTALS_SCHEMA, "string"
        )
        self._publications = Journal(spark, f"{output}/publications")

    def publish(self, notifications: DataFrame, cutoff: datetime) -> None:
        """Publish totals for notifications logged before ``cutoff``, which must not precede the previous cutoff."""
        if (
            last_publication := self._publications.last()
        ) and cutoff < datetime.fromisoformat(last_publication["cutoff"]):
            raise ValueError(
                f"the totals are already published until {last_publication['cutoff']}"
            )
        run_id = new_run_id()
        on_time_df = notifications.filter(
            F.col("logged_at") < stamps.timestamp_ntz_literal(cutoff)
        )
        self._as_published.append(aggregate_outcomes(on_time_df, *_KEYS), run_id)
        self.table.replace_days(
            self._published(run_id).withColumn("rewritten", F.lit(False))
        )
        self._publications.append(cutoff=cutoff.isoformat(), run_id=run_id)

    def backfill(self, notifications: DataFrame) -> None:
        """Overwrite day partitions that have late notifications, reading only those logged since the last cutoff."""
        last_publication = self._publications.last()
        if last_publication is None:
            raise ValueError(f"nothing has been published in {self.table.path}")
        cutoff = stamps.timestamp_ntz_literal(
            datetime.fromisoformat(last_publication["cutoff"])
        )
        with cached(
            aggregate_outcomes(
                notifications.filter(F.col("logged_at") >= cutoff), *_KEYS
            )
        ) as late_totals:
            affected_totals = self._published(last_publication["run_id"]).join(
                late_totals, "day", "left_semi"
            )
            combined_df = affected_totals.unionByName(
                late_totals, allowMissingColumns=True
            )
            totals = merge_totals(
                combined_df, _KEYS, ["orders", "amount", "orders_before"]
            )
            self.table.replace_days(totals.withColumn("rewritten", F.lit(True)))

    def _published(self, run_id: str) -> DataFrame:
        return self._as_published.read([run_id]).withColumn(
            "orders_before", F.col("orders")
        )

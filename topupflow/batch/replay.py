"""Repair and replay notifications that were rejected only because of field formatting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topupflow.functions import checks, stamps
from topupflow.operators.parallel import run_concurrently
from topupflow.operators.records import RECORD_SCHEMA, with_facts
from topupflow.sinks.keyed import SnapshotTable
from topupflow.sinks.tables import AppendTable

_HISTORY_SCHEMA = f"record_id bigint, logged_at timestamp_ntz, {RECORD_SCHEMA}"


def repair_rejected_records(rejected: DataFrame) -> DataFrame:
    """Normalize the fields that fail validation and list them in the ``repaired`` column."""
    digits = F.regexp_replace("receive_notify_time", "[^0-9]", "")
    end_timestamp = F.when(
        F.length(digits) == stamps.SECOND, F.rpad(digits, stamps.STAMP, "0")
    ).otherwise(digits)
    repairs = [
        ("request_id", "request_id", checks.has_start(), F.trim("request_id")),
        ("end", "receive_notify_time", checks.has_end(), end_timestamp),
        (
            "fee",
            "chargefee",
            checks.has_fee(),
            F.translate("chargefee", ",\N{YEN SIGN}", "."),
        ),
    ]
    return rejected.withColumns(
        {
            "repaired": F.concat_ws(
                ",", *(F.when(~is_valid, label) for label, _, is_valid, _ in repairs)
            ),
            **{
                column: F.when(is_valid, F.col(column)).otherwise(fixed)
                for _, column, is_valid, fixed in repairs
            },
        }
    )


class NotificationStore:
    """The ``accepted`` and ``quarantine`` notification tables. Batch 0 is the initial load; later ones are replays."""

    def __init__(self, spark: SparkSession, output: str):
        self.accepted = AppendTable(
            spark, f"{output}/accepted", f"{_HISTORY_SCHEMA}, repaired string"
        )
        self.quarantine = SnapshotTable(
            spark, f"{output}/quarantine", f"{_HISTORY_SCHEMA}, reason string"
        )

    def load(self, history: DataFrame) -> None:
        valid_df = history.filter(checks.is_valid_notification()).withColumn(
            "repaired", F.lit(None).cast("string")
        )
        checked_df = history.filter(checks.is_notification()).withColumn(
            "reason", checks.notification_fault()
        )
        run_concurrently(
            history.sparkSession,
            lambda: self.accepted.append(valid_df, 0),
            lambda: self.quarantine.replace(
                checked_df.filter(F.col("reason").isNotNull()).hint("rebalance"), 0
            ),
        )

    def replay(self) -> None:
        """Move each quarantined notification that is valid after repair to the accepted table exactly once.

        The quarantine table is updated last, so the next run completes an interrupted replay.
        """
        batch_id = self.quarantine.next_batch()
        quarantined = self.quarantine.read()
        recovered = (
            repair_rejected_records(quarantined)
            .filter(checks.is_valid_notification())
            .distinct()
        )
        self.accepted.append(
            recovered.join(self._replayed(), "record_id", "left_anti"), batch_id
        )
        self.quarantine.replace(
            quarantined.join(self._replayed(), "record_id", "left_anti"), batch_id
        )

    def _replayed(self) -> DataFrame:
        """Read the accepted rows from replay batches. Only these can share a record ID with a quarantined row."""
        return self.accepted.read(self.accepted.batches()[1:])

    def recovered(self) -> DataFrame:
        """Return the recovered notifications with their repaired values."""
        return with_facts(self._replayed()).select(
            "record_id",
            "request_id",
            F.col("receive_notify_time").alias("end_stamp"),
            "fee",
            "success",
            "repaired",
        )

"""Build the typed notification fact table and the order ledger, both partitioned by order day."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topupflow.functions import checks, stamps
from topupflow.operators.orders import (
    group_by_order,
    deduplicate_records,
    find_skewed_orders,
)
from topupflow.operators.parallel import run_concurrently
from topupflow.operators.provinces import with_province
from topupflow.operators.records import (
    RECORD_SCHEMA,
    requests_and_notifications,
    valid_notifications,
)
from topupflow.sinks.tables import DayPartitionedTable

FACT_SCHEMA = (
    "record_id bigint, request_id string, day string, hour string, minute string, province string, "
    "ok bigint, fail bigint, amount double, duration_ms bigint, duration_units bigint"
)
QUARANTINE_SCHEMA = f"record_id bigint, logged_at timestamp_ntz, {RECORD_SCHEMA}, reason string, day string"
LEDGER_SCHEMA = (
    "request_id string, state string, province string, fee double, duration_ms bigint, "
    "requests bigint, notifications bigint, day string"
)


def build_recharge_facts(history: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Return one typed row per valid notification. Failures contribute no amount or duration units."""
    is_success = F.col("success")
    return with_province(valid_notifications(history), dictionary).withColumns(
        {
            "ok": is_success.cast("bigint"),
            "fail": (~is_success).cast("bigint"),
            "duration_units": F.when(
                is_success, stamps.duration_units(F.col("duration_ms"))
            ).otherwise(0),
        }
    )


class FactTable:
    """Partitions ``facts`` by order day and ``quarantine`` by log date, since rejected records may have no order day."""

    def __init__(self, spark: SparkSession, output: str):
        self.facts = DayPartitionedTable(spark, f"{output}/facts", FACT_SCHEMA)
        self.quarantine = DayPartitionedTable(
            spark, f"{output}/quarantine", QUARANTINE_SCHEMA
        )

    def rebuild(self, history: DataFrame, dictionary: DataFrame) -> None:
        """Overwrite the day partitions present in ``history``, which must contain all records for those days."""
        rejected_df = history.withColumns(
            {
                "reason": checks.notification_fault(),
                "day": stamps.format_time(F.col("logged_at"), stamps.DAY),
            }
        ).filter(F.col("reason").isNotNull())
        run_concurrently(
            history.sparkSession,
            lambda: self.facts.replace_days(build_recharge_facts(history, dictionary)),
            lambda: self.quarantine.replace_days(rejected_df),
        )


def _aggregate_orders(history: DataFrame, gather: bool) -> DataFrame:
    """Return each order's distinct request and notification counts and the record that sets its state (``deciding``)."""
    is_notification = F.col("is_answer")
    records = requests_and_notifications(history)
    deduplicated_df = deduplicate_records(
        records, "is_answer", "end_ms", "province_code", "fee", "success", gather=gather
    )
    # Requests have a null end_ms, so they sort below every notification.
    precedence = F.when(is_notification, F.col("record_id")).otherwise(
        F.bitwise_not("record_id")
    )
    return group_by_order(deduplicated_df).agg(
        F.max(
            F.struct(
                "end_ms",
                precedence.alias("precedence"),
                "province_code",
                "fee",
                "success",
            )
        ).alias("deciding"),
        F.count_if(~is_notification).alias("requests"),
        F.count_if(is_notification).alias("notifications"),
    )


def build_order_states(history: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Return one row per order, based on its latest notification or, if there is none, its first request.

    Most orders are shuffled once. Ids skewed by repeated redelivery take two shuffles to distribute their rows.
    """
    is_skewed = F.col("request_id").isin(find_skewed_orders(history))
    non_skewed_orders = _aggregate_orders(history.filter(~is_skewed), gather=True)
    orders = non_skewed_orders.unionByName(
        _aggregate_orders(history.filter(is_skewed), gather=False)
    )
    state = (
        F.when(F.col("notifications") == 0, "unanswered")
        .when(F.col("success"), "succeeded")
        .otherwise("failed")
    )
    return with_province(orders.select("*", "deciding.*"), dictionary).withColumns(
        {
            "state": state,
            "duration_ms": F.col("end_ms") - F.col("start_ms"),
            "day": stamps.period_key(stamps.DAY),
        }
    )


def publish_order_ledger(
    history: DataFrame, dictionary: DataFrame, output: str
) -> DataFrame:
    """Write the result of ``build_order_states`` partitioned by order day and return the stored table."""
    ledger = DayPartitionedTable(
        history.sparkSession, f"{output}/orders", LEDGER_SCHEMA
    )
    ledger.replace_days(build_order_states(history, dictionary))
    return ledger.read()

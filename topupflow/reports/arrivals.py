"""Topic arrival reports: late messages, offset gaps and hourly snapshots of success counts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topupflow.functions import checks, stamps
from topupflow.functions.money import money_sum
from topupflow.operators.ordered import integer_block, running_sums
from topupflow.operators.provinces import with_province
from topupflow.operators.records import parse_notifications, topic_notifications
from topupflow.operators.reuse import materialize

WAIT_SECONDS = (2, 60, 600, 3600, 86400)


def delay_profile(
    messages: DataFrame, thresholds_seconds: Sequence[int] = WAIT_SECONDS
) -> DataFrame:
    """Aggregate late notifications and their amount per day and delay threshold, measured from the end time."""
    delay_us = stamps.epoch_micros(F.col("arrived_at")) - F.col("end_ms") * 1000
    threshold_metrics = []
    for threshold in thresholds_seconds:
        is_late = F.col("delay_us") > threshold * 1_000_000
        threshold_metrics.append(
            F.struct(
                F.lit(threshold).alias("wait_seconds"),
                F.count("*").alias("messages"),
                F.count_if(is_late).alias("late"),
                (F.count_if(is_late) / F.count("*")).alias("late_share"),
                money_sum(F.when(is_late, F.col("amount"))).alias("late_amount"),
            )
        )
    delays = topic_notifications(messages).withColumn("delay_us", delay_us)
    return (
        delays.groupBy("day")
        .agg(F.array(*threshold_metrics).alias("waits"))
        .select("day", F.inline("waits"))
    )


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Find missing offset ranges between messages in each shard, which may indicate message loss.

    Each message emits +1 at its offset and -1 at the next offset. Consecutive offsets cancel out,
    so only the gap boundaries need to be sorted.
    """
    offset = F.col("shard_offset")
    edge_deltas = F.explode(
        F.create_map(F.lit(1), offset, F.lit(-1), offset + 1)
    ).alias("change", "edge")
    edges = (
        messages.select("shard", edge_deltas)
        .groupBy("shard", "edge")
        .agg(F.sum("change").alias("change"))
    )
    gap_starts = {"gap": (F.col("change") < 0).cast("int")}
    return (
        running_sums(
            edges.filter(F.col("change") != 0),
            ["shard"],
            ["edge"],
            integer_block("edge"),
            gap_starts,
        )
        .groupBy("shard", "gap")
        .agg(F.min("edge").alias("from_offset"), F.max("edge").alias("until_offset"))
        .select(
            "shard",
            "from_offset",
            "until_offset",
            (F.col("until_offset") - F.col("from_offset")).alias("missing"),
        )
        .filter(F.col("missing") > 0)
    )


def snapshot_history(messages: DataFrame, province_lookup: DataFrame) -> DataFrame:
    """Return each province's cumulative success count at the end of every hour in which an outcome arrived.

    Counts are forward-filled across snapshots until the province's next change. Hours without any
    arrivals produce no rows, regardless of the length of the gap.
    """
    outcomes = with_province(
        parse_notifications(messages, "payload").filter(checks.has_result()),
        province_lookup,
    )
    arrival_hour = F.struct(
        F.col("arrived_at").cast("date").alias("date"),
        F.hour("arrived_at").alias("hour"),
    )
    changes = materialize(
        outcomes.groupBy(arrival_hour.alias("arrival"), "province").agg(
            F.count_if(checks.is_success()).alias("added")
        )
    )
    hours = changes.select("arrival").distinct()
    snapshots = running_sums(
        hours, [], ["arrival"], F.col("arrival.date"), {"snapshot": F.lit(1)}
    )
    province_window = Window.partitionBy("province").orderBy("snapshot")
    intervals = changes.join(snapshots, "arrival").select(
        "province",
        "added",
        F.sum("added").over(province_window).alias("successes"),
        F.col("snapshot").alias("since"),
        (F.lead("snapshot").over(province_window) - 1).alias("until"),
    )
    last_snapshot = hours.agg(F.count("*")).scalar()
    return (
        intervals.withColumn("until", F.coalesce("until", last_snapshot))
        .withColumn("snapshot", F.explode(F.sequence("since", "until")))
        .join(snapshots, "snapshot")
        .select(
            F.format_string(
                "%s%02d",
                stamps.format_time(F.col("arrival.date"), stamps.DAY),
                "arrival.hour",
            ).alias("snapshot_hour"),
            "province",
            "successes",
            F.when(F.col("snapshot") == F.col("since"), F.col("added"))
            .otherwise(0)
            .alias("added"),
        )
    )

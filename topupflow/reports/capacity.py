"""Peak load reports for sizing each province's gateway. Inputs are orders with a province column.

Orders are pre-aggregated per millisecond and then partitioned by clock hour, so each window partition
is bounded by about an hour of millisecond buckets, regardless of traffic volume.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topupflow.functions import stamps
from topupflow.operators.ordered import running_sums


def _daily_peak(loads: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return the maximum ``load`` as ``peak`` and its earliest timestamp as ``peak_at``, per province and day."""
    day = stamps.time_bucket_index(F.col("at_ms"), stamps.DAY_MS)
    peak = F.min(F.struct((-F.col("load")).alias("negated_load"), "at_ms"))
    return loads.groupBy("province", day).agg(
        stamps.format_millis(peak["at_ms"], stamps.DAY).alias("day"),
        (-peak["negated_load"]).alias("peak"),
        stamps.format_millis(peak["at_ms"]).alias("peak_at"),
        *extra_aggs,
    )


def peak_orders_per_minute(orders: DataFrame) -> DataFrame:
    """Find the busiest 60-second window per province and day, among windows beginning at an order's start time."""
    start_counts = orders.groupBy("province", F.col("start_ms").alias("at_ms")).count()
    start_hour = stamps.time_bucket_index(F.col("at_ms"), stamps.HOUR_MS)
    # Replicate each hour's first minute into the previous hour, whose last windows overlap it.
    overlap_hour = stamps.time_bucket_index(
        F.col("at_ms") - stamps.MINUTE_MS, stamps.HOUR_MS
    )
    hour_window = Window.partitionBy("province", "clock_hour").orderBy("at_ms")

    def cumulative_count(offset_ms: int) -> Column:
        return F.sum("count").over(
            hour_window.rangeBetween(Window.unboundedPreceding, offset_ms)
        )

    # Subtract cumulative sums: Spark recomputes a sliding frame for every row, but sums an expanding one in one pass.
    loads = (
        start_counts.withColumn(
            "clock_hour", F.explode(F.sequence(overlap_hour, start_hour))
        )
        .withColumn(
            "load",
            cumulative_count(stamps.MINUTE_MS - 1)
            - cumulative_count(0)
            + F.col("count"),
        )
        .filter(F.col("clock_hour") == start_hour)
    )
    return _daily_peak(loads, F.sum("count").alias("orders")).select(
        "province",
        "day",
        "orders",
        F.col("peak").alias("peak_orders"),
        F.col("peak_at").alias("peak_start"),
    )


def peak_concurrent_orders(orders: DataFrame) -> DataFrame:
    """Find the peak number of orders concurrently awaiting their first response, per province and day."""
    boundary_events = F.array(
        F.struct(F.col("start_ms").alias("at_ms"), F.lit(1).alias("change")),
        F.struct(F.col("end_ms").alias("at_ms"), F.lit(-1).alias("change")),
    )
    event_counts = (
        orders.filter(F.col("duration_ms") > 0)
        .select("province", F.inline(boundary_events))
        .groupBy("province", "at_ms", "change")
        .count()
    )
    clock_hour = stamps.time_bucket_index(F.col("at_ms"), stamps.HOUR_MS)
    in_flight = {"load": F.col("change") * F.col("count")}
    loads = running_sums(
        event_counts, ["province"], ["at_ms", "change"], clock_hour, in_flight
    )
    return _daily_peak(loads.filter(F.col("change") == 1)).select(
        "province", "day", "peak", "peak_at"
    )

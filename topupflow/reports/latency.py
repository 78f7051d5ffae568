"""Recharge latency and service level reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topupflow.functions import checks, stamps
from topupflow.operators.joins import null_safe_join
from topupflow.operators.ordered import integer_block, running_sums, top_n_per_group

# The rank error of the approximate quantiles is at most 1 / accuracy of the group size.
QUANTILE_ACCURACY = 2000


def duration_percentiles(notifications: DataFrame) -> DataFrame:
    """Compute the exact mean, maximum and nearest-rank percentiles of success durations per province and day.

    Uses a duration histogram with cumulative counts computed in blocks, so even the largest province-day
    is never sorted in a single task. Negative durations are counted but excluded from the statistics.
    """
    group_cols = ["province", "day"]
    duration = F.col("duration_ms")
    count = F.col("count")
    histogram = (
        notifications.filter("success").groupBy(*group_cols, "duration_ms").count()
    )
    valid_count = F.when(duration >= 0, count).otherwise(0)
    summary = histogram.groupBy(*group_cols).agg(
        F.sum(valid_count).alias("measured"),
        F.sum(count - valid_count).alias("negative"),
        F.try_divide(
            F.sum(valid_count * duration.cast("double")), F.sum(valid_count)
        ).alias("mean_ms"),
    )
    ranked = running_sums(
        histogram,
        group_cols,
        ["duration_ms"],
        integer_block("duration_ms"),
        {"rank": valid_count},
    )
    return (
        null_safe_join(ranked, summary, group_cols)
        .groupBy(*summary.columns)
        .agg(
            *(
                F.min(
                    F.when(
                        (duration >= 0)
                        & (F.col("rank") * 100 >= F.col("measured") * percent),
                        duration,
                    )
                ).alias(f"p{percent}_ms")
                for percent in (50, 90, 99)
            ),
            F.max(F.when(duration >= 0, duration)).alias("max_ms"),
        )
    )


def approximate_quantiles(notifications: DataFrame) -> DataFrame:
    """Estimate median and tail latency by outcome, per province and nationwide, using bounded-size sketches."""
    province = F.col("province")
    success = F.col("success")
    percents = (50, 95, 99)
    quantiles = F.percentile_approx(
        "duration_ms", [percent / 100 for percent in percents], QUANTILE_ACCURACY
    )
    return (
        notifications.filter(~checks.ends_before_start())
        .groupingSets([[province, success], [success]], province, success)
        .agg(
            F.when(F.grouping("province") == 1, "nation")
            .otherwise("province")
            .alias("scope"),
            F.count("*").alias("measured"),
            *(
                quantiles[index].alias(f"p{percent}_ms")
                for index, percent in enumerate(percents)
            ),
        )
        .select(
            "scope",
            "province",
            "success",
            "measured",
            *(f"p{percent}_ms" for percent in percents),
        )
    )


def slowest_orders(orders: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` orders with the longest time to first response, per province and day."""
    durations = orders.select("province", "day", "request_id", "duration_ms", "success")
    slowest = top_n_per_group(
        durations, ["province", "day"], [F.desc("duration_ms"), "request_id"], top_n
    )
    return slowest.select(
        "province", "day", "place", "request_id", "duration_ms", "success"
    )


def service_levels(
    sent_orders: DataFrame, threshold_ms: int = stamps.MINUTE_MS, target: float = 0.85
) -> DataFrame:
    """Compute SLO attainment and error budget consumption per province and day.

    An order meets the SLO if its first response is a success within ``threshold_ms``. Unanswered orders are
    misses. Orders with a negative duration are counted as ``wrong_clock`` and are not eligible.
    ``week_budget_used`` is the miss rate of eligible orders over the last seven calendar days, divided by
    the miss rate that ``target`` allows. A value above 1 means the province is in breach.
    """
    duration = F.col("end_ms") - F.col("start_ms")
    eligible_count = F.col("orders") - F.col("wrong_clock")
    week_window = (
        Window.partitionBy("province").orderBy("day_number").rangeBetween(-6, 0)
    )
    miss_rate = 1 - F.try_divide(
        F.sum("in_time").over(week_window), F.sum(eligible_count).over(week_window)
    )
    return (
        sent_orders.groupBy("province", stamps.period_key(stamps.DAY).alias("day"))
        .agg(
            F.count("*").alias("orders"),
            F.count_if(F.col("success") & duration.between(0, threshold_ms)).alias(
                "in_time"
            ),
            F.count_if(duration.isNull()).alias("unanswered"),
            F.count_if(duration < 0).alias("wrong_clock"),
        )
        .withColumn("day_number", stamps.day_number())
        .withColumn("attainment", F.try_divide(F.col("in_time"), eligible_count))
        .withColumn("week_budget_used", miss_rate / (1 - target))
        .drop("day_number")
    )

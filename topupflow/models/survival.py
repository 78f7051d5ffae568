"""Survival analysis of order response times, including orders that are still pending."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topupflow.functions import stamps
from topupflow.operators.ordered import integer_block, running_sums

WAIT_SECONDS = (2, 10, 60, 600, 3600, 86400)


def estimate_survival_curves(
    orders: DataFrame, history: DataFrame, horizons: Sequence[int] = WAIT_SECONDS
) -> DataFrame:
    """Return the Kaplan-Meier estimate of the share of sent orders still pending, per province and horizon in seconds.

    Duration percentiles cover only answered orders, so they understate latency in provinces that
    drop orders. Here, unanswered orders are right-censored at the latest ``logged_at`` in
    ``history``. Orders with a negative wait indicate clock skew and are excluded.
    """
    cutoff_ms = history.agg(
        F.floor(stamps.epoch_micros(F.max("logged_at")) / 1000)
    ).scalar()
    waited_ms = F.coalesce("end_ms", cutoff_ms) - F.col("start_ms")
    # Exact waits beyond the longest horizon do not affect the estimate, so they share one overflow bin.
    histogram = (
        orders.withColumn(
            "waited_ms", F.least(waited_ms, F.lit(max(horizons) * 1000 + 1))
        )
        .groupBy("province", "waited_ms")
        .agg(
            F.count("end_ms").alias("answered"),
            F.count_if(F.col("end_ms").isNull()).alias("unanswered"),
        )
        .filter(F.col("waited_ms") >= 0)
    )
    order_count = F.col("answered") + F.col("unanswered")
    sort_order = [F.desc("waited_ms")]
    at_risk = running_sums(
        histogram,
        ["province"],
        sort_order,
        -integer_block("waited_ms"),
        {"waiting": order_count},
    )
    points = []
    for horizon in horizons:
        answered = F.when(
            F.col("waited_ms") <= horizon * 1000, F.col("answered")
        ).otherwise(0)
        points.append(
            F.struct(
                F.lit(horizon).alias("wait_seconds"),
                F.sum(order_count).alias("orders"),
                F.sum(answered).alias("answered"),
                F.product(1 - answered / F.col("waiting")).alias("still_waiting"),
            )
        )
    return (
        at_risk.groupBy("province")
        .agg(F.array(*points).alias("points"))
        .select("province", F.inline("points"))
    )

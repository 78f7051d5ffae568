"""Detect sustained increases in a province's failure rate that are too small to show in any single hour."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topupflow.operators.totals import aggregate_outcomes

# A failure rate of at least this multiple of the baseline is classified as an outage rather than drift.
OUTAGE_FACTOR = 3


def _with_cusum(hourly_df: DataFrame, odds_ratio: float) -> DataFrame:
    """Add ``evidence``, Page's CUSUM of log-likelihood ratios, and ``stretch``, a run id that increments on reset.

    The CUSUM resets whenever it would fall below 0. This equals the running sum minus its running
    minimum, so window functions can compute it without a loop.
    """
    province_window = Window.partitionBy("province")
    running_window = province_window.orderBy("hour")
    baseline_rate = F.sum("failures").over(province_window) / F.sum("orders").over(
        province_window
    )
    log_normalizer = F.log1p(F.col("usual_rate") * (odds_ratio - 1))
    log_likelihood_ratio = (
        F.col("failures") * math.log(odds_ratio) - F.col("orders") * log_normalizer
    )
    return (
        hourly_df.withColumn("usual_rate", baseline_rate)
        .withColumn("total", F.sum(log_likelihood_ratio).over(running_window))
        .withColumn(
            "evidence",
            F.col("total") - F.least(F.min("total").over(running_window), F.lit(0.0)),
        )
        .withColumn("stretch", F.count_if(F.col("evidence") == 0).over(running_window))
    )


def detect_failure_drifts(
    notifications: DataFrame, odds_ratio: float = 2.0, alarm_threshold: float = 4.0
) -> DataFrame:
    """Return the periods in which a province's failure odds appear to be ``odds_ratio`` times its baseline.

    A period runs from ``first_hour`` to ``last_hour``, where its CUSUM peaks. ``alarm_hour`` is when
    the CUSUM first reached ``alarm_threshold``. ``kind`` is ``outage`` if the failure rate is at least
    ``OUTAGE_FACTOR`` times the baseline, else ``drift``. Windows process only one row per province and hour.
    """
    cusum_df = _with_cusum(
        aggregate_outcomes(notifications, "province", "hour"), odds_ratio
    ).filter("evidence > 0")
    running_window = Window.partitionBy("province", "stretch").orderBy("hour")
    is_outage = F.col("peak.failures") >= OUTAGE_FACTOR * F.col("usual_rate") * F.col(
        "peak.orders"
    )
    return (
        cusum_df.withColumns(
            {name: F.sum(name).over(running_window) for name in ("orders", "failures")}
        )
        .groupBy("province", "stretch", "usual_rate")
        .agg(
            F.min("hour").alias("first_hour"),
            F.min(F.when(F.col("evidence") >= alarm_threshold, F.col("hour"))).alias(
                "alarm_hour"
            ),
            F.max(F.struct("evidence", "hour", "orders", "failures")).alias("peak"),
        )
        .filter(F.col("alarm_hour").isNotNull())
        .select(
            "province",
            "first_hour",
            "alarm_hour",
            F.col("peak.hour").alias("last_hour"),
            "peak.orders",
            "peak.failures",
            "usual_rate",
            "peak.evidence",
            F.when(is_outage, "outage").otherwise("drift").alias("kind"),
        )
    )

"""Iterative models of log recharge duration per province.

Records are aggregated once into a distributed duration histogram. Each iteration joins the histogram
with one row of parameters per province and aggregates it to compute the updated parameters.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topupflow.functions import checks
from topupflow.operators.joins import null_safe_join
from topupflow.operators.reuse import cached, materialize_lookup

# Initial typical duration of each mixture component, in milliseconds.
MIXTURE_COMPONENTS = {"fast": 3_000, "slow": 100_000}

_ROUNDING_TOLERANCE = 1e-9
_MIN_STDDEV = 0.1
_MIN_MEMBERSHIP = 1e-6
_MIN_WEIGHT = 1e-300


def _log_duration_histogram(notifications: DataFrame) -> DataFrame:
    counts = (
        notifications.filter(checks.ends_after_start())
        .groupBy("province", "duration_ms")
        .count()
    )
    return counts.select("province", F.log("duration_ms").alias("value"), "count")


def _weighted_mean_and_stddev(weight: Column, center: Column) -> tuple[Column, Column]:
    """Return the weighted mean and stddev of ``value``. Pass a ``center`` near the mean for numerical stability."""
    offset = F.col("value") - center
    mean_offset = F.try_divide(F.sum(weight * offset), F.sum(weight))
    variance = (
        F.try_divide(F.sum(weight * offset * offset), F.sum(weight))
        - mean_offset * mean_offset
    )
    return F.first(center) + mean_offset, F.sqrt(F.greatest(variance, F.lit(0.0)))


def compute_clipped_baselines(
    notifications: DataFrame, num_stddevs: float = 3, max_iterations: int = 20
) -> DataFrame:
    """Compute each province's typical successful recharge duration and alert threshold by sigma clipping.

    Clipped outliers are never restored, so the retained values always form one range, ``low`` to ``high``.
    """
    with cached(_log_duration_histogram(notifications.filter("success"))) as histogram:
        params = materialize_lookup(
            histogram.groupBy("province").agg(
                F.sum("count").alias("measured"),
                F.lit(0).alias("rounds"),
                F.min("value").alias("low"),
                F.max("value").alias("high"),
                F.avg("value").alias("mean"),
            )
        )
        mean, stddev = _weighted_mean_and_stddev(F.col("count"), F.col("mean"))
        stddev = F.when(F.min("value") < F.max("value"), stddev).otherwise(0.0)
        margin = num_stddevs * stddev + _ROUNDING_TOLERANCE
        has_outliers = (F.min("value") < mean - margin) | (
            F.max("value") > mean + margin
        )
        should_clip = has_outliers & (F.first("rounds") < max_iterations)
        param_updates = [
            F.first("measured").alias("measured"),
            F.sum("count").alias("kept"),
            mean.alias("mean"),
            stddev.alias("deviation"),
            should_clip.alias("removes"),
            (F.first("rounds") + should_clip.cast("int")).alias("rounds"),
            F.greatest(F.min("value"), F.when(should_clip, mean - margin)).alias("low"),
            F.least(F.max("value"), F.when(should_clip, mean + margin)).alias("high"),
        ]
        while True:
            inliers = null_safe_join(histogram, params, ["province"]).filter(
                "value BETWEEN low AND high"
            )
            params = materialize_lookup(inliers.groupBy("province").agg(*param_updates))
            if params.filter("removes").isEmpty():
                break
    return params.select(
        "province",
        "measured",
        "kept",
        "rounds",
        F.exp("mean").alias("typical_ms"),
        F.exp(F.col("mean") + num_stddevs * F.col("deviation")).alias("limit_ms"),
    )


def _log_density(component: str) -> Column:
    weight, mean, stddev = (
        F.col(f"{component}_{name}") for name in ("weight", "mean", "deviation")
    )
    z_score = (F.col("value") - mean) / stddev
    return (
        F.log(F.greatest(weight, F.lit(_MIN_WEIGHT)) / stddev) - z_score * z_score / 2
    )


def _update_component_params(component: str) -> list[Column]:
    membership = F.col(f"{component}_members")
    mean, stddev = _weighted_mean_and_stddev(membership, F.col(f"{component}_mean"))
    updates = {
        f"{component}_mean": mean,
        f"{component}_deviation": F.greatest(stddev, F.lit(_MIN_STDDEV)),
    }
    has_members = F.sum(membership) >= _MIN_MEMBERSHIP
    return [
        (F.sum(membership) / F.sum("count")).alias(f"{component}_weight"),
        *(
            F.when(has_members, value).otherwise(F.first(name)).alias(name)
            for name, value in updates.items()
        ),
    ]


def fit_duration_mixture(
    notifications: DataFrame, iterations: int = 15, min_samples: int = 100
) -> DataFrame:
    """Fit a mixture of fast (direct) and slow (queued) durations per province by expectation-maximisation."""
    sample_count = F.sum("count").alias("measured")
    initial_params = {
        f"{component}_{name}": F.lit(value)
        for component, typical_ms in MIXTURE_COMPONENTS.items()
        for name, value in (
            ("weight", 0.5),
            ("mean", math.log(typical_ms)),
            ("deviation", 1.0),
        )
    }
    slow_log_odds = _log_density("slow") - _log_density("fast")
    memberships = {
        "fast_members": F.col("count") / (1 + F.exp(slow_log_odds)),
        "slow_members": F.col("count") / (1 + F.exp(-slow_log_odds)),
    }
    param_updates = [
        sample_count,
        *_update_component_params("fast"),
        *_update_component_params("slow"),
    ]
    with cached(_log_duration_histogram(notifications)) as histogram:
        sample_sizes = (
            histogram.groupBy("province")
            .agg(sample_count)
            .filter(F.col("measured") >= min_samples)
        )
        params = materialize_lookup(sample_sizes.withColumns(initial_params))
        for _ in range(iterations):
            assignments = null_safe_join(histogram, params, ["province"]).withColumns(
                memberships
            )
            params = materialize_lookup(
                assignments.groupBy("province").agg(*param_updates)
            )
    return params.select(
        "province",
        "measured",
        F.col("slow_weight").alias("slow_share"),
        F.exp("fast_mean").alias("fast_ms"),
        F.exp("slow_mean").alias("slow_ms"),
    )

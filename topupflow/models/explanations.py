"""Detect nationwide failure spikes and attribute each to a few traffic slices."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topupflow.functions import keys, stamps
from topupflow.functions.money import fee_band
from topupflow.operators.joins import null_safe_join
from topupflow.operators.ordered import merge_spans, top_n_per_group
from topupflow.operators.reuse import materialize_lookup, materialize

# A slice filters on any subset of these dimensions; null in a result is a wildcard.
_TRAFFIC_DIMENSIONS = ("province", "fee_band", "hour")
SLICE_DIMENSIONS = (*_TRAFFIC_DIMENSIONS, "result_code")

_SLOT_MS = 10 * stamps.MINUTE_MS

# Log-likelihood penalty for each dimension a slice filters on, to suppress false positives.
_PENALTY_PER_ATTRIBUTE = 3.0


def _aggregate_cells(notifications: DataFrame) -> DataFrame:
    is_failure = ~F.col("success")
    return notifications.groupBy(
        keys.province_label().alias("province"),
        fee_band(F.col("fee")).alias("fee_band"),
        "hour",
        stamps.time_bucket_index(F.col("start_ms"), _SLOT_MS).alias("slot"),
        F.when(is_failure, F.col("bussiness_rst")).alias("result_code"),
    ).agg(F.count("*").alias("orders"), F.count_if(is_failure).alias("failures"))


def _sum_columns(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]


def _find_spike_hours(cells: DataFrame, min_lift: float) -> DataFrame:
    """Return each spike hour with the start and end of its spike.

    A spike hour's national failure rate is at least ``min_lift`` times the median and significantly above it.
    """
    hourly = cells.groupBy("hour").agg(*_sum_columns("orders", "failures"))
    median_rate = hourly.agg(
        F.percentile(F.col("failures") / F.col("orders"), 0.5, F.col("orders"))
    ).scalar()
    failures = F.col("failures")
    expected = F.col("usual")
    spike_hours = hourly.withColumn("usual", median_rate * F.col("orders")).filter(
        (failures >= min_lift * expected)
        & (failures >= expected + 3 * F.sqrt(expected + 1))
    )
    start_ms = stamps.hour_number() * stamps.HOUR_MS
    spikes = merge_spans(
        spike_hours.select(start_ms.alias("first_ms"), start_ms.alias("last_ms")),
        [],
        stamps.HOUR_MS,
        [],
    )
    return spikes.withColumn(
        "hour_ms", F.explode(F.sequence("first_ms", "last_ms", F.lit(stamps.HOUR_MS)))
    ).select(
        stamps.format_millis(F.col("hour_ms"), stamps.HOUR).alias("hour"),
        stamps.format_millis(F.col("first_ms"), stamps.HOUR).alias("rise_start"),
        stamps.format_millis(F.col("last_ms"), stamps.HOUR).alias("rise_end"),
    )


def _with_expected_failures(cells: DataFrame, spike_hours: DataFrame) -> DataFrame:
    """Return the cells in spike hours, with the failures ``expected`` at their province's non-spike rate."""
    baseline = cells.join(spike_hours, "hour", "left_anti").groupBy("province")
    baseline_rates = baseline.agg(
        ((F.sum("failures") + 1) / (F.sum("orders") + 10)).alias("calm_rate")
    )
    spike_cells = cells.join(spike_hours, "hour").join(
        baseline_rates, "province", "left"
    )
    return spike_cells.withColumn(
        "expected", F.col("orders") * F.coalesce("calm_rate", F.lit(0.1))
    ).drop("calm_rate")


def _expand_with_wildcards(df: DataFrame, *dimensions: str) -> DataFrame:
    """Expand each row into every combination of its own value and a null wildcard in the given dimensions."""
    return reduce(
        lambda acc, name: acc.withColumn(name, F.explode(F.array(name, F.lit(None)))),
        dimensions,
        df,
    )


def _count_baseline_failures(cells: DataFrame, spike_hours: DataFrame) -> DataFrame:
    """Count failures outside spike hours as ``calm``, by province and result code, including wildcard totals."""
    failures = cells.filter("failures > 0").join(spike_hours, "hour", "left_anti")
    return (
        _expand_with_wildcards(failures, "province", "result_code")
        .groupBy("province", "result_code")
        .agg(F.sum("failures").alias("calm"))
    )


def _select_best_slices(cells: DataFrame, baseline: DataFrame) -> DataFrame:
    """Return the slice with the most significant excess failures in each spike, if any, as ``chosen``.

    Expected failures are scaled by each result code's baseline share (``usual_share``), so a stable common
    code does not mask a spike in a rare one. ``usual_part`` is the slice's ratio of expected to actual failures.
    """
    failures = F.col("failures")
    expected = F.col("expected") * F.col("usual_share")
    num_filters = sum(F.col(name).isNotNull().cast("int") for name in SLICE_DIMENSIONS)
    score = (
        failures * F.log(failures / expected)
        - (failures - expected)
        - _PENALTY_PER_ATTRIBUTE * (num_filters + 1)
    )
    traffic = (
        _expand_with_wildcards(cells, *_TRAFFIC_DIMENSIONS)
        .groupBy("rise_start", *_TRAFFIC_DIMENSIONS)
        .agg(*_sum_columns("failures", "expected"))
    )
    traffic = traffic.filter("failures > expected").drop("failures")
    slices = (
        _expand_with_wildcards(cells.filter("failures > 0"), *SLICE_DIMENSIONS)
        .groupBy("rise_start", *SLICE_DIMENSIONS)
        .agg(*_sum_columns("failures"))
    )
    slices = null_safe_join(
        null_safe_join(slices, traffic, ["rise_start", *_TRAFFIC_DIMENSIONS]),
        baseline,
        ["province", "result_code"],
        "left",
    )
    baseline_totals = baseline.filter("result_code IS NULL").select(
        "province", F.col("calm").alias("all_calm")
    )
    significant_slices = (
        null_safe_join(slices, baseline_totals, ["province"], "left")
        .fillna(0, ["calm", "all_calm"])
        .withColumn("usual_share", (F.col("calm") + 1) / (F.col("all_calm") + 1))
        .withColumn("evidence", score)
        .filter((failures > expected) & (F.col("evidence") > 0))
    )
    best_slices = top_n_per_group(
        significant_slices,
        ["rise_start"],
        [F.round("evidence", 6).desc(), *SLICE_DIMENSIONS],
        1,
    )
    return best_slices.select(
        "rise_start",
        F.struct(*SLICE_DIMENSIONS).alias("chosen"),
        "usual_share",
        (expected / failures).alias("usual_part"),
    )


def _matches_selected_slice(*dimensions: str) -> Column:
    return reduce(
        Column.__and__,
        (
            F.col(f"chosen.{d}").isNull() | F.col(f"chosen.{d}").eqNullSafe(F.col(d))
            for d in dimensions
        ),
    )


def _summarize_explanations(matched_cells: DataFrame) -> DataFrame:
    """Compute each explanation's totals, first and last anomalous slots, and ``net_excess`` across all result codes."""
    group_keys = ["rise_start", "rise_end", "place", "chosen"]
    anomalous_slot_ms = F.when(
        F.col("failures") > 2 * F.col("expected"), F.col("slot") * _SLOT_MS
    )
    metrics = {
        "net_excess": F.col("failures") - F.col("expected"),
        "failures": F.when(
            _matches_selected_slice("result_code"), F.col("failures")
        ).otherwise(0.0),
        "expected": F.col("expected") * F.col("usual_share"),
    }
    return (
        matched_cells.withColumns(metrics)
        .groupBy(*group_keys, "slot")
        .agg(*_sum_columns("orders", *metrics))
        .groupBy(*group_keys)
        .agg(
            stamps.format_millis(F.min(anomalous_slot_ms), stamps.MINUTE).alias(
                "first_slot"
            ),
            stamps.format_millis(F.max(anomalous_slot_ms), stamps.MINUTE).alias(
                "last_slot"
            ),
            *_sum_columns("orders", *metrics),
        )
    )


def explain_failure_spikes(
    notifications: DataFrame, max_explanations: int = 4, min_lift: float = 1.5
) -> DataFrame:
    """Rank the slices that explain each spike (consecutive hours with an elevated national failure rate).

    Slices are selected greedily, and each selected slice's failures are scaled down to the expected count.
    Later slices therefore report only residual ``failures``, making ``explained_share`` additive within a spike.
    Failures that merely shifted between result codes do not count as explained.
    """
    cells = materialize(_aggregate_cells(notifications))
    spike_hours = materialize_lookup(_find_spike_hours(cells, min_lift))
    baseline = materialize_lookup(_count_baseline_failures(cells, spike_hours))
    residual = spike_cells = materialize(_with_expected_failures(cells, spike_hours))
    matched_dfs = []
    for rank in range(1, max_explanations + 1):
        best_slices = materialize_lookup(_select_best_slices(residual, baseline))
        joined = residual.join(best_slices, "rise_start")
        matched_dfs.append(
            joined.filter(_matches_selected_slice(*_TRAFFIC_DIMENSIONS)).withColumn(
                "place", F.lit(rank)
            )
        )
        if rank == max_explanations or best_slices.isEmpty():
            break
        unexplained = F.col("failures") * F.when(
            _matches_selected_slice(*SLICE_DIMENSIONS), F.col("usual_part")
        ).otherwise(1.0)
        residual = materialize(
            joined.withColumn("failures", unexplained).select(*spike_cells.columns)
        )
    excess = F.col("failures") - F.col("expected")
    spike_excess = spike_cells.groupBy("rise_start").agg(
        F.sum(excess).alias("rise_excess")
    )
    return (
        _summarize_explanations(reduce(DataFrame.unionByName, matched_dfs))
        .join(spike_excess, "rise_start")
        .select(
            "rise_start",
            "rise_end",
            "place",
            "chosen.*",
            "first_slot",
            "last_slot",
            "orders",
            "failures",
            F.col("expected").alias("expected_failures"),
            F.try_divide(
                F.least(excess, F.col("net_excess")), F.col("rise_excess")
            ).alias("explained_share"),
        )
    )

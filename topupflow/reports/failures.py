"""Recharge failure analysis by province, time and failure code. Inputs include a province column."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topupflow.functions import stamps
from topupflow.functions.money import money_sum
from topupflow.operators.joins import null_safe_join
from topupflow.operators.ordered import merge_spans, running_sums, with_range_blocks
from topupflow.operators.orders import group_by_order
from topupflow.operators.reuse import materialize
from topupflow.operators.totals import aggregate_outcomes
from topupflow.shipping import ship_package

OUTAGE_SLOT_MINUTES = 10
_PAIR_MOMENTS_SCHEMA = (
    "hours bigint, products double, "
    "province_a string, sum_a double, squares_a double, least_a double, most_a double, "
    "province_b string, sum_b double, squares_b double, least_b double, most_b double"
)


def rank_failure_codes(notifications: DataFrame) -> DataFrame:
    """Rank each province's failure codes by frequency, with their fees, share and cumulative share.

    Free-text errors make code cardinality grow with the data, so codes are ranked in range blocks.
    """
    order = [F.desc("failures"), "result_code"]
    codes = (
        notifications.where(~F.col("success"))
        .groupBy("province", F.col("bussiness_rst").alias("result_code"))
        .agg(F.count("*").alias("failures"), money_sum("fee").alias("failed_fees"))
    )
    codes = with_range_blocks(codes, "province", *order)
    ranked = running_sums(
        codes,
        ["province"],
        order,
        F.col("block"),
        {"place": F.lit(1), "so_far": F.col("failures")},
    )
    totals = codes.groupBy("province").agg(F.sum("failures").alias("total"))
    return null_safe_join(ranked, totals, ["province"]).select(
        "province",
        "result_code",
        "failures",
        "failed_fees",
        F.col("place").cast("int"),
        (F.col("failures") / F.col("total")).alias("share"),
        (F.col("so_far") / F.col("total")).alias("running_share"),
    )


def recovery_by_failure_code(notifications: DataFrame) -> DataFrame:
    """Compute the recovery rate and mean time to recovery of initially failed orders, per first failure code.

    If a code has a high recovery rate, it is worth waiting before refunding the customer.
    """
    outcome = F.struct("end_ms", "record_id", "success", "bussiness_rst", "fee")
    orders = group_by_order(notifications).agg(
        F.min(outcome).alias("first"), F.max(outcome).alias("last")
    )
    is_recovered = F.col("last.success")
    return (
        orders.where(~F.col("first.success"))
        .groupBy(F.col("first.bussiness_rst").alias("result_code"))
        .agg(
            F.count("*").alias("orders"),
            F.count_if(is_recovered).alias("recovered"),
            (F.count_if(is_recovered) / F.count("*")).alias("recovery_rate"),
            money_sum(F.when(is_recovered, F.col("last.fee"))).alias(
                "recovered_amount"
            ),
            F.avg(
                F.when(is_recovered, F.col("last.end_ms") - F.col("first.end_ms"))
            ).alias("mean_recovery_ms"),
        )
    )


def find_failure_streaks(orders: DataFrame, min_length: int = 3) -> DataFrame:
    """Find streaks of consecutive failed orders per province, ordered by request id.

    Orders are grouped by the number of preceding successes, so each group holds one streak and the
    success that ends it, if any.
    """
    blocks = with_range_blocks(
        orders.select("province", "request_id", "success", "fee"),
        "province",
        "request_id",
    )
    success_flag = F.col("success").cast("int")
    running_counts = running_sums(
        blocks,
        ["province"],
        ["request_id"],
        F.col("block"),
        {"successes": success_flag},
    )
    is_failure = ~F.col("success")
    failed_id = F.when(is_failure, F.col("request_id"))
    return (
        running_counts.groupBy(
            "province", (F.col("successes") - success_flag).alias("run")
        )
        .agg(
            F.min(failed_id).alias("first_request_id"),
            F.max(failed_id).alias("last_request_id"),
            F.count_if(is_failure).alias("failures"),
            money_sum(F.when(is_failure, F.col("fee"))).alias("failed_fees"),
            F.bool_or("success").alias("recovered"),
        )
        .where(F.col("failures") >= min_length)
        .drop("run")
    )


def detect_rate_spikes(
    notifications: DataFrame, factor: int = 3, min_failures: int = 2
) -> DataFrame:
    """Find hours in which a province's failure rate is at least ``factor`` times its rate over the prior 24 hours."""
    baseline_window = (
        Window.partitionBy("province").orderBy("hour_number").rangeBetween(-24, -1)
    )
    hourly = (
        aggregate_outcomes(notifications, "province", "hour")
        .withColumn("hour_number", stamps.hour_number())
        .select(
            "province",
            "hour",
            "orders",
            "failures",
            F.sum("orders").over(baseline_window).alias("base_orders"),
            F.sum("failures").over(baseline_window).alias("base_failures"),
            (F.col("failures") / F.col("orders")).alias("failure_rate"),
        )
    )
    # Cross-multiply as decimals to keep the comparison exact at the threshold and avoid overflow on large counts.
    failures, orders = (
        F.col(name).cast("decimal(18, 0)") for name in ("failures", "orders")
    )
    is_spike = failures * F.col("base_orders") >= orders * (
        F.col("base_failures") * factor
    )
    return hourly.where((F.col("failures") >= min_failures) & is_spike)


def detect_incidents(notifications: DataFrame, min_failures: int = 2) -> DataFrame:
    """Merge adjacent ten-minute slots with an outage into incidents, with province counts and failure totals.

    A province has an outage in a slot if most of its notifications, and at least ``min_failures``, are
    failures. Only distinct slots are merged, so the time range bounds their number.
    """
    slot_ms = OUTAGE_SLOT_MINUTES * stamps.MINUTE_MS
    is_failure = ~F.col("success")
    outages = materialize(
        notifications.withColumn(
            "slot", stamps.time_bucket_index(F.col("start_ms"), slot_ms)
        )
        .groupBy("province", "slot")
        .agg(
            F.count_if(is_failure).alias("failures"),
            F.count_if("success").alias("successes"),
            money_sum(F.when(is_failure, F.col("fee"))).alias("failed_fees"),
            (F.min("slot") * slot_ms).alias("begins_ms"),
        )
        .where(
            (F.col("failures") >= min_failures)
            & (F.col("failures") > F.col("successes"))
        )
    )
    spans = merge_spans(
        outages.selectExpr("begins_ms AS first_ms", "begins_ms AS last_ms"),
        [],
        slot_ms,
        [],
    )
    slots = spans.select(
        "first_ms",
        F.explode(F.sequence("first_ms", "last_ms", F.lit(slot_ms))).alias("begins_ms"),
    )
    return (
        outages.join(slots, "begins_ms")
        .groupBy("first_ms")
        .agg(
            stamps.format_millis(F.min("begins_ms"), stamps.MINUTE).alias("first_slot"),
            stamps.format_millis(F.max("begins_ms"), stamps.MINUTE).alias("last_slot"),
            F.count_distinct(F.struct("province")).alias("provinces"),
            F.sum("failures").alias("failures"),
            money_sum("failed_fees").alias("failed_fees"),
        )
        .drop("first_ms")
    )


def _pair_moments(key: tuple[int, int, int], rows: pd.DataFrame) -> pd.DataFrame:
    """Compute partial correlation statistics for the province pairs in one tile pair and block of hours.

    Returns the count, sums, sums of squares and products, and min/max over each pair's shared hours.
    """
    series = rows.pivot(index="hour", columns="province", values="rate").sort_index(
        axis="columns"
    )
    provinces = series.columns.to_numpy()
    rates = series.to_numpy()
    is_active = series.notna().to_numpy()
    tile_ids = rows.groupby("province")["tile"].first()[provinces].to_numpy()
    pair_mask = (tile_ids[:, None] != tile_ids) | (key[0] == key[1])
    a, b = np.nonzero(np.triu((is_active.T @ is_active) & pair_mask, 1))
    is_shared = is_active[:, a] & is_active[:, b]
    moments = {
        "hours": is_shared.sum(axis=0),
        "products": (rates[:, a] * rates[:, b]).sum(axis=0, where=is_shared),
    }
    for side, indices in (("a", a), ("b", b)):
        side_rates = rates[:, indices]
        moments |= {
            f"province_{side}": provinces[indices],
            f"sum_{side}": side_rates.sum(axis=0, where=is_shared),
            f"squares_{side}": (side_rates * side_rates).sum(axis=0, where=is_shared),
            f"least_{side}": side_rates.min(axis=0, where=is_shared, initial=np.inf),
            f"most_{side}": side_rates.max(axis=0, where=is_shared, initial=-np.inf),
        }
    return pd.DataFrame(moments)


def find_correlated_provinces(
    notifications: DataFrame,
    min_hours: int = 12,
    min_correlation: float = 0.1,
    tile_size: int = 32,
    block_hours: int = 168,
) -> DataFrame:
    """Find province pairs whose hourly failure rates are correlated over the hours in which both were active.

    Each group holds the rates of two tiles of about ``tile_size`` provinces over about ``block_hours`` hours,
    and yields partial sums per pair for Spark to aggregate. This avoids generating a row per pair and hour.
    """
    ship_package(notifications.sparkSession)
    hourly = aggregate_outcomes(
        notifications.where(F.col("province").isNotNull()), "province", "hour"
    )
    rate = F.col("failures") / F.col("orders")
    window = Window.partitionBy("province")
    # Mean-centring preserves the correlation and avoids catastrophic cancellation in the sums of squares.
    rates = materialize(
        hourly.withColumns(
            {
                "active_hours": F.count("*").over(window),
                "rate": rate - F.avg(rate).over(window),
            }
        )
        .where(F.col("active_hours") >= min_hours)
        .select("province", "hour", "rate")
    )
    num_provinces, num_hours = rates.agg(
        F.count_distinct("province"), F.count_distinct("hour")
    ).first()
    num_tiles = max(1, math.ceil(num_provinces / tile_size))
    num_blocks = max(1, math.ceil(num_hours / block_hours))
    block = F.pmod(F.xxhash64("hour"), F.lit(num_blocks))

    def comoment(products_col: str, left: str, right: str) -> Column:
        return F.sum(products_col) - F.sum(f"sum_{left}") * F.sum(
            f"sum_{right}"
        ) / F.sum("hours")

    denominator = F.sqrt(
        comoment("squares_a", "a", "a") * comoment("squares_b", "b", "b")
    )
    has_variance = (F.min("least_a") < F.max("most_a")) & (
        F.min("least_b") < F.max("most_b")
    )
    correlation = F.when(
        has_variance, F.try_divide(comoment("products", "a", "b"), denominator)
    )
    return (
        rates.withColumn("tile", F.pmod(F.xxhash64("province"), F.lit(num_tiles)))
        .withColumn("other_tile", F.explode(F.sequence(F.lit(0), F.lit(num_tiles - 1))))
        .groupBy(F.least("tile", "other_tile"), F.greatest("tile", "other_tile"), block)
        .applyInPandas(_pair_moments, _PAIR_MOMENTS_SCHEMA)
        .groupBy("province_a", "province_b")
        .agg(F.sum("hours").alias("shared_hours"), correlation.alias("correlation"))
        .where(
            (F.col("shared_hours") >= min_hours)
            & (F.col("correlation") > min_correlation)
        )
    )

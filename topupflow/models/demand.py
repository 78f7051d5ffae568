"""Demand models per province: week-ahead hourly forecasts and clustering by daily load curve."""

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topupflow.functions import stamps
from topupflow.operators.joins import null_safe_join
from topupflow.operators.reuse import (
    create_local_dataframe,
    materialize_lookup,
    materialize,
)

HOURS_PER_WEEK = 7 * 24

# Seasonal factors that adjust the national weekly profile for a province, from coarse to fine. Each value
# is the order count at which the province's own data gets the same weight as the prior.
_SEASONAL_PRIOR_STRENGTHS = {"hour_of_day": 12, "weekday": 50, "hour_of_week": 100}

# Prior strength for weekly growth, which is assumed to be a few percent at most.
_GROWTH_PRIOR_STRENGTH = 2000

# A day below this fraction of a typical day's orders is treated as missing; its few orders have bad timestamps.
_MIN_DAY_SHARE = 0.1


def count_hourly_orders(orders: DataFrame) -> DataFrame:
    """Count ``orders`` by ``province`` and start hour (``hour_number``)."""
    start_hour = stamps.time_bucket_index(F.col("start_ms"), stamps.HOUR_MS).alias(
        "hour_number"
    )
    return orders.groupBy("province", start_hour).agg(F.count("*").alias("orders"))


def _hour_of_week(hour_number: Column) -> Column:
    return stamps.weekday(stamps.time_bucket_index(hour_number, 24)) * 24 + F.pmod(
        hour_number, F.lit(24)
    )


def _get_covered_hours(history: DataFrame) -> DataFrame:
    """Return every ``hour_number`` of the recorded days, including empty hours, from their first order onward."""
    daily_df = history.groupBy(
        stamps.time_bucket_index(F.col("hour_number"), 24).alias("day")
    ).agg(F.sum("orders").alias("orders"), F.min("hour_number").alias("first_hour"))
    weighted_median = daily_df.agg(
        F.percentile("orders", 0.5, F.col("orders"))
    ).scalar()
    covered_days = daily_df.filter(F.col("orders") >= _MIN_DAY_SHARE * weighted_median)
    hours = covered_days.select(
        F.explode(F.sequence(F.col("day") * 24, F.col("day") * 24 + 23)).alias(
            "hour_number"
        )
    )
    return hours.filter(
        F.col("hour_number") >= covered_days.agg(F.min("first_hour")).scalar()
    )


def _fit_weekly_profiles(training_df: DataFrame, coverage: DataFrame) -> DataFrame:
    """Estimate baseline (``usual``) orders per province and ``hour_of_week``, given each hour's ``weeks`` of coverage.

    Small provinces are shrunk toward the national weekly profile while large ones keep their own, which
    limits variance at low volume and bias at high volume. An hour with no coverage is imputed
    from the same hour on other days.
    """
    order_counts = training_df.groupBy("province", "hour_of_week").agg(
        F.sum("orders").alias("orders")
    )
    orders_by_hour = F.map_from_entries(
        F.collect_list(F.struct("hour_of_week", "orders"))
    )
    hour_of_week = F.col("hour_of_week")
    weeks = F.coalesce("weeks", F.lit(0))
    profiles = (
        order_counts.groupBy("province")
        .agg(F.sum("orders").alias("volume"), orders_by_hour.alias("by_hour"))
        .withColumn(
            "hour_of_week",
            F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(HOURS_PER_WEEK - 1))),
        )
        .select(
            "province",
            "volume",
            "hour_of_week",
            stamps.time_bucket_index(hour_of_week, 24).alias("weekday"),
            (hour_of_week % 24).alias("hour_of_day"),
            F.coalesce(F.try_element_at("by_hour", hour_of_week), F.lit(0)).alias(
                "orders"
            ),
        )
        .join(coverage, "hour_of_week", "left")
    )
    national_windows = (
        Window.partitionBy(season_col) for season_col in ("hour_of_week", "hour_of_day")
    )
    shares = (
        F.try_divide(
            F.sum("orders").over(window), F.sum(F.col("volume") * weeks).over(window)
        )
        for window in national_windows
    )
    profiles = profiles.withColumn(
        "usual", F.col("volume") * F.coalesce(*shares, F.lit(0.0))
    )
    for season_col, prior_strength in _SEASONAL_PRIOR_STRENGTHS.items():
        window = Window.partitionBy("province", season_col)
        seasonal_factor = (F.sum("orders").over(window) + prior_strength) / (
            F.sum(F.col("usual") * weeks).over(window) + prior_strength
        )
        profiles = profiles.withColumn("usual", F.col("usual") * seasonal_factor)
    return profiles.select("province", "hour_of_week", "usual", "mean_week")


def _fit_weekly_growth(training_df: DataFrame, coverage: DataFrame) -> DataFrame:
    """Fit each province's least-squares weekly ``growth`` relative to its mean, shrunk toward the national rate.

    An hour is compared only with the same hour of other recorded weeks, so a gap does not look like a trend.
    """
    joined_df = training_df.join(coverage, "hour_of_week")
    slope_terms = [
        F.sum(F.col("orders") * (F.col("week") - F.col("mean_week"))).alias("tilt"),
        (
            F.sum(F.col("orders") * F.col("week_variance")) + _GROWTH_PRIOR_STRENGTH
        ).alias("evidence"),
    ]
    national_growth = (
        joined_df.agg(*slope_terms).select(F.col("tilt") / F.col("evidence")).scalar()
    )
    growth = (F.col("tilt") + _GROWTH_PRIOR_STRENGTH * national_growth) / F.col(
        "evidence"
    )
    return (
        joined_df.groupBy("province")
        .agg(*slope_terms)
        .select("province", growth.alias("growth"))
    )


def forecast_week(hourly_df: DataFrame, start_date: date) -> DataFrame:
    """Return ``forecast`` and ``actual`` orders for the 168 hours from ``start_date``, per province seen before it.

    The forecast extrapolates the province's weekly profile by its growth rate. Both are fitted on the
    full history, regardless of its length or missing days.
    """
    start_hour = (start_date - date(1970, 1, 1)).days * 24
    hour_number = F.col("hour_number")
    hourly_df = materialize(hourly_df)
    history = hourly_df.filter(hour_number < start_hour)
    time_features = {
        "week": stamps.time_bucket_index(hour_number - start_hour, HOURS_PER_WEEK),
        "hour_of_week": _hour_of_week(hour_number),
    }
    covered_hours = materialize_lookup(
        _get_covered_hours(history).withColumns(time_features)
    )
    week_stats = (
        F.count("*").alias("weeks"),
        F.avg("week").alias("mean_week"),
        F.var_pop("week").alias("week_variance"),
    )
    training_df = history.join(covered_hours, "hour_number")
    coverage = materialize_lookup(
        covered_hours.groupBy("hour_of_week").agg(*week_stats)
    )
    trend_factor = F.greatest(
        1 - F.col("growth") * F.coalesce("mean_week", F.lit(0.0)), F.lit(0.0)
    )
    profiles = _fit_weekly_profiles(training_df, coverage)
    growth = _fit_weekly_growth(training_df, coverage)
    forecasts = null_safe_join(profiles, growth, ["province"]).select(
        "province", "hour_of_week", (F.col("usual") * trend_factor).alias("forecast")
    )
    forecast_hours = F.sequence(
        F.lit(start_hour).cast("bigint"), F.lit(start_hour + HOURS_PER_WEEK - 1)
    )
    hour_spine = (
        history.select("province")
        .distinct()
        .withColumn("hour_number", F.explode(forecast_hours))
    )
    hour_spine = hour_spine.withColumn("hour_of_week", _hour_of_week(hour_number))
    hourly_forecasts = null_safe_join(
        hour_spine, forecasts, ["province", "hour_of_week"], "left"
    )
    return null_safe_join(
        hourly_forecasts, hourly_df, ["province", "hour_number"], "left"
    ).select(
        "province",
        stamps.format_millis(hour_number * stamps.HOUR_MS, stamps.HOUR).alias("hour"),
        F.coalesce("orders", F.lit(0)).alias("actual"),
        F.coalesce("forecast", F.lit(0.0)).alias("forecast"),
    )


def _compute_daily_load_curves(hourly_df: DataFrame) -> DataFrame:
    """Return each province's total ``orders`` and its ``curve`` of order counts for the 24 hours of the day."""
    orders_by_hour = (
        F.sum(F.when(F.col("hour_of_day") == hour, F.col("orders")).otherwise(0))
        for hour in range(24)
    )
    return (
        hourly_df.withColumn("hour_of_day", F.pmod("hour_number", F.lit(24)))
        .groupBy("province")
        .agg(F.sum("orders").alias("orders"), F.array(*orders_by_hour).alias("curve"))
    )


def _ward_labels(points: np.ndarray, num_clusters: int) -> list[int]:
    """Run agglomerative clustering with Ward linkage. Labels start at 1, ordered by each cluster's first member."""
    clusters = [[index] for index in range(len(points))]
    while len(clusters) > num_clusters:
        centroids = np.array([points[cluster].mean(axis=0) for cluster in clusters])
        inverse_sizes = 1 / np.array([len(cluster) for cluster in clusters])
        merge_costs = ((centroids[:, None] - centroids) ** 2).sum(axis=2) / (
            inverse_sizes[:, None] + inverse_sizes
        )
        np.fill_diagonal(merge_costs, np.inf)
        first, second = sorted(
            np.unravel_index(merge_costs.argmin(), merge_costs.shape)
        )
        clusters[first] += clusters.pop(second)
    labels = {
        index: label for label, cluster in enumerate(clusters, 1) for index in cluster
    }
    return [labels[index] for index in range(len(points))]


def cluster_provinces_by_load(
    orders: DataFrame, num_clusters: int = 4, max_provinces: int = 200
) -> DataFrame:
    """Cluster provinces with at least ``1 / max_provinces`` of all orders by their daily load curve.

    At most ``max_provinces`` can meet this threshold, so their curves are clustered on the driver.
    """
    curves = materialize(_compute_daily_load_curves(count_hourly_orders(orders)))
    eligible_df = curves.filter(
        F.col("orders") * max_provinces >= curves.agg(F.sum("orders")).scalar()
    )
    provinces = eligible_df.orderBy("province").take(max_provinces)
    profiles = [tuple(count / row.orders for count in row.curve) for row in provinces]
    labels = _ward_labels(np.array(profiles), min(num_clusters, len(set(profiles))))
    rows = [
        (row.province, row.orders, profile, label)
        for row, profile, label in zip(provinces, profiles, labels)
    ]
    return create_local_dataframe(
        orders.sparkSession,
        rows,
        "province string, orders bigint, profile array<double>, cluster int",
    )

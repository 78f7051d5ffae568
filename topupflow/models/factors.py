"""Estimate failure rate multipliers for province, day and hour of day by iterative proportional fitting."""

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topupflow.functions import stamps
from topupflow.operators.reuse import cached, create_local_dataframe, materialize
from topupflow.operators.totals import aggregate_outcomes

DIMENSIONS = ("province", "day", "hour_of_day")
_TIME_DIMENSIONS = DIMENSIONS[1:]
_SCHEMA = (
    "dimension string, level string, orders bigint, failures bigint, factor double"
)


def _with_province_factors(cells: DataFrame, hourly_pdf: pd.DataFrame) -> DataFrame:
    """Add ``factor``: each province's ratio of observed to expected failures at the current hourly ``rate``."""
    rates = create_local_dataframe(
        cells.sparkSession,
        list(zip(hourly_pdf["hour"], hourly_pdf["rate"])),
        "hour string, rate double",
    )
    window = Window.partitionBy("province")
    failures, expected = (
        F.sum(value).over(window)
        for value in (F.col("failures"), F.col("orders") * F.col("rate"))
    )
    factor = F.when(failures > 0, failures / expected).otherwise(0.0)
    return cells.join(F.broadcast(rates), "hour").withColumn("factor", factor)


def fit_failure_factors(notifications: DataFrame, iterations: int = 20) -> DataFrame:
    """Fit one factor per level; a notification's expected failures are the overall rate times its three factors.

    Each iteration runs one Spark job over the counts per province and hour, which stay partitioned by
    province. The job updates the province factors and returns one sum per calendar hour, used to update
    the day and hour-of-day factors on the driver. Only hourly aggregates are collected or broadcast.
    """
    if iterations < 1:
        raise ValueError("the fit needs at least one sweep")
    counts = [F.sum(name).alias(name) for name in ("orders", "failures")]
    totals = aggregate_outcomes(notifications, "province", "hour").select(
        "province", "hour", "orders", "failures"
    )
    with cached(
        totals.repartition(
            notifications.sparkSession.sparkContext.defaultParallelism, "province"
        )
    ) as cells:
        time_cols = stamps.period_key(stamps.DAY, "hour").alias("day"), F.right(
            "hour", F.lit(2)
        ).alias("hour_of_day")
        hourly_pdf = (
            cells.groupBy("hour", *time_cols).agg(*counts).toArrow().to_pandas()
        )
        hourly_pdf["rate"] = hourly_pdf["failures"].sum() / max(
            hourly_pdf["orders"].sum(), 1
        )
        time_factors = {
            name: hourly_pdf.groupby(name)[["orders", "failures"]]
            .sum()
            .assign(factor=1.0)
            for name in _TIME_DIMENSIONS
        }
        for _ in range(iterations):
            scaled = _with_province_factors(cells, hourly_pdf)
            exposure = hourly_pdf["hour"].map(
                dict(
                    scaled.groupBy("hour")
                    .agg(F.sum(F.expr("orders * factor")))
                    .collect()
                )
            )
            for name, factor_pdf in time_factors.items():
                expected = (
                    (exposure * hourly_pdf["rate"]).groupby(hourly_pdf[name]).sum()
                )
                adjustment = (factor_pdf["failures"] / expected).where(
                    factor_pdf["failures"] > 0, 0.0
                )
                factor_pdf["factor"] *= adjustment
                hourly_pdf["rate"] *= hourly_pdf[name].map(adjustment)
        province_factors = materialize(
            scaled.groupBy("province").agg(*counts, F.max("factor").alias("factor"))
        )
    time_rows = [
        (name, *row)
        for name, factor_pdf in time_factors.items()
        for row in factor_pdf.itertuples()
    ]
    return create_local_dataframe(notifications.sparkSession, time_rows, _SCHEMA).union(
        province_factors.select(F.lit("province"), "*")
    )

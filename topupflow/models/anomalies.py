"""Hourly anomaly scores per province, based on volume, amount, failure rate and duration."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topupflow.functions import stamps
from topupflow.functions.money import money_sum
from topupflow.operators.joins import null_safe_join
from topupflow.operators.reuse import materialize

SIGNALS = ("volume", "amount", "failure", "duration")

# The interquartile range of a standard normal distribution.
_NORMAL_IQR = 1.349

# Order count at which a province's own hour-of-day seasonality gets the same weight as the national prior.
_SEASONALITY_PRIOR_STRENGTH = 12


def _aggregate_hourly_metrics(notifications: DataFrame) -> DataFrame:
    log_metrics = {"amount": F.log("amount"), "duration": F.log("duration_ms")}
    moments = (
        F.struct(
            F.count(value).alias("n"),
            F.sum(value).alias("total"),
            F.sum(value * value).alias("squares"),
        ).alias(f"log_{name}")
        for name, value in log_metrics.items()
    )
    start_hour = stamps.time_bucket_index(F.col("start_ms"), stamps.HOUR_MS).alias(
        "hour_number"
    )
    return notifications.groupBy("province", start_hour).agg(
        F.count("*").alias("orders"),
        F.count_if(~F.col("success")).alias("failures"),
        money_sum("amount").alias("amount"),
        *moments,
    )


def _fill_missing_hours(hourly_df: DataFrame) -> DataFrame:
    """Fill in all 24 hours of each day on which a province had or was expected to have orders; add daily totals."""
    daily_df = hourly_df.groupBy(
        "province",
        stamps.time_bucket_index(F.col("hour_number"), 24).alias("day_number"),
    )
    daily_df = daily_df.agg(F.sum("orders").alias("day_orders"))
    national_df = daily_df.groupBy("day_number").agg(
        F.sum("day_orders").alias("nation_orders")
    )
    calendar, total_orders = (
        national_df.agg(expr).scalar()
        for expr in (F.collect_list(F.struct("*")), F.sum("nation_orders"))
    )
    provinces = daily_df.groupBy("province").agg(
        F.sum("day_orders").alias("volume"), F.min("day_number").alias("since")
    )
    expects_orders = (F.col("day_number") > F.col("since")) & (
        F.col("volume") / total_orders * F.col("nation_orders") >= 1
    )
    date_spine = provinces.withColumn("calendar", calendar).select(
        *provinces.columns, F.inline("calendar")
    )
    hour_spine = (
        null_safe_join(date_spine, daily_df, ["province", "day_number"], "left")
        .filter(F.col("day_orders").isNotNull() | expects_orders)
        .fillna(0, ["day_orders"])
        .withColumn("hour_of_day", F.explode(F.sequence(F.lit(0), F.lit(23))))
        .withColumn("hour_number", F.col("day_number") * 24 + F.col("hour_of_day"))
    )
    return null_safe_join(
        hour_spine, hourly_df, ["province", "hour_number"], "left"
    ).fillna(0, ["orders", "failures", "amount"])


def _with_expected_orders(hourly_df: DataFrame) -> DataFrame:
    """Add ``expected_orders``: daily national volume split by province and hour shares, adjusted for seasonality.

    A province's seasonality is estimated from other days only, so an empty hour cannot lower its own expectation.
    """
    province_window = Window.partitionBy("province")
    hour_window = Window.partitionBy("hour_of_day")
    hour_share = F.sum("orders").over(hour_window) / F.sum("day_orders").over(
        hour_window
    )
    province_share = F.sum("day_orders").over(province_window) / F.sum(
        "nation_orders"
    ).over(province_window)

    def leave_one_out_sum(name: str) -> Column:
        return (
            F.sum(name).over(Window.partitionBy("province", "hour_of_day"))
            - F.col(name)
            + _SEASONALITY_PRIOR_STRENGTH
        )

    baseline_df = hourly_df.withColumn(
        "usual", F.col("nation_orders") * hour_share * province_share
    )
    return baseline_df.withColumn(
        "expected_orders",
        F.col("usual") * leave_one_out_sum("orders") / leave_one_out_sum("usual"),
    )


def _signal_z_scores() -> dict[str, Column]:
    """Return each signal's deviation from the province baseline in standard errors; null where an hour has no data."""
    province_window = Window.partitionBy("province")

    def z_score_of_mean(moments: Column) -> Column:
        n, total, sum_squares = (
            F.sum(moments[name]).over(province_window)
            for name in ("n", "total", "squares")
        )
        mean = F.try_divide(total, n)
        stddev = F.sqrt(
            F.greatest(F.try_divide(sum_squares, n) - mean * mean, F.lit(1e-4))
        )
        return (
            (F.try_divide(moments.total, moments.n) - mean) * F.sqrt(moments.n) / stddev
        )

    baseline_rate = F.sum("failures").over(province_window) / F.sum("orders").over(
        province_window
    )
    # Stabilize the variance with a square-root transform for counts and an arcsine transform for rates.
    return {
        "volume_z": 2
        * (F.sqrt(F.col("orders") + 3 / 8) - F.sqrt(F.col("expected_orders") + 3 / 8)),
        "amount_z": z_score_of_mean(F.col("log_amount")),
        "failure_z": 2
        * F.sqrt("orders")
        * (F.asin(F.sqrt("failure_rate")) - F.asin(F.sqrt(baseline_rate))),
        "duration_z": z_score_of_mean(F.col("log_duration")),
    }


def _robust_scale_by_province(score_col: str) -> Column:
    """Rescale by the province's median and IQR, so that its normal variation is not flagged as anomalous."""
    quartiles = F.percentile(score_col, [0.25, 0.5, 0.75]).over(
        Window.partitionBy("province")
    )
    scale = F.greatest((quartiles[2] - quartiles[0]) / _NORMAL_IQR, F.lit(1.0))
    return F.coalesce((F.col(score_col) - quartiles[1]) / scale, F.lit(0.0))


def compute_hourly_anomaly_scores(notifications: DataFrame) -> DataFrame:
    """Return one row per province and hour with a z-score per signal, a combined ``score`` and the ``main_signal``.

    A normal hour scores about 2; scores above 5 warrant investigation. Hours and days without orders are also scored.
    """
    hourly_df = _with_expected_orders(
        _fill_missing_hours(materialize(_aggregate_hourly_metrics(notifications)))
    )
    z_columns = [f"{signal}_z" for signal in SIGNALS]
    scored_df = (
        hourly_df.withColumn(
            "failure_rate", F.try_divide(F.col("failures"), F.col("orders"))
        )
        .withColumns(_signal_z_scores())
        .withColumns({name: _robust_scale_by_province(name) for name in z_columns})
    )
    top_signal = F.greatest(
        *(
            F.struct(F.abs(f"{name}_z").alias("z"), F.lit(name).alias("signal"))
            for name in SIGNALS
        )
    )
    return scored_df.select(
        "province",
        stamps.format_millis(F.col("hour_number") * stamps.HOUR_MS, stamps.HOUR).alias(
            "hour"
        ),
        "orders",
        "expected_orders",
        "amount",
        "failure_rate",
        F.exp(F.try_divide(F.col("log_duration.total"), F.col("log_duration.n"))).alias(
            "typical_ms"
        ),
        *z_columns,
        F.sqrt(sum(F.col(name) ** 2 for name in z_columns)).alias("score"),
        top_signal["signal"].alias("main_signal"),
    )

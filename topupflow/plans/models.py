"""Model plans. Models are fitted to a data folder's archive; predictions cover orders from ``cutoff`` onward."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from topupflow.batch import modelling
from topupflow.models import (
    anomalies,
    demand,
    drift,
    durations,
    evaluation,
    explanations,
    factors,
    survival,
)
from topupflow.sources.tables import DataFolder
from topupflow.storage import create_scratch_dir

TRAINING_CUTOFF = date(2024, 2, 26)


def failure_risk_model(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Return the predicted failure risk and actual outcome of each order from ``cutoff`` onward."""
    orders = DataFolder(spark, data_dir).orders
    model = modelling.FailureRiskModel(spark, create_scratch_dir(spark, "model"))
    model.train(orders, before=cutoff)
    return model.score(orders, since=cutoff)


def failure_model_quality(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Evaluate the failure model for each day from ``cutoff`` onward to detect when it has gone stale."""
    return evaluation.evaluate_daily_risk(failure_risk_model(spark, data_dir, cutoff))


def recharge_duration_model(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Return the predicted and actual response time of each order from ``cutoff`` onward."""
    orders = DataFolder(spark, data_dir).orders
    model = modelling.WaitingTimeModel(spark, create_scratch_dir(spark, "model"))
    model.train(orders, before=cutoff)
    return model.score(orders, since=cutoff)


def hourly_demand_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Return forecast and actual hourly orders per province for the week starting at ``cutoff``."""
    return modelling.publish_forecast(
        DataFolder(spark, data_dir).orders, cutoff, create_scratch_dir(spark, "demand")
    )


def duration_baseline_clipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each province's baseline recharge duration and alert threshold, excluding outliers."""
    return durations.compute_clipped_baselines(
        DataFolder(spark, data_dir).notifications
    )


def duration_fast_slow_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a mixture of direct and queued durations per province and estimate the share of queued orders."""
    return durations.fit_duration_mixture(DataFolder(spark, data_dir).notifications)


def answer_waiting_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate survival curves per province: the share of orders awaiting a response at six time horizons."""
    data = DataFolder(spark, data_dir)
    return survival.estimate_survival_curves(data.sent_orders, data.history)


def failure_rate_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the multiplicative effect of each province, day and hour of day on the failure rate."""
    return factors.fit_failure_factors(DataFolder(spark, data_dir).notifications)


def failure_rate_drifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect sustained rises in each province's hourly failure rate, distinguishing mild drift from outages."""
    return drift.detect_failure_drifts(DataFolder(spark, data_dir).notifications)


def province_load_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the larger provinces into four groups by daily load profile."""
    return demand.cluster_provinces_by_load(DataFolder(spark, data_dir).orders)


def province_hour_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score per province and hour and identify the anomalous signal."""
    return anomalies.compute_hourly_anomaly_scores(
        DataFolder(spark, data_dir).notifications
    )


def failure_spike_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each nationwide failure spike to the few traffic segments that account for it."""
    return explanations.explain_failure_spikes(
        DataFolder(spark, data_dir).notifications
    )

"""Predict an order's failure risk and duration from features available when it is placed.

Both models are additive in three features: province, hour of day and fee band.
"""

from functools import cache

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topupflow.functions import keys, stamps
from topupflow.functions.money import fee_band
from topupflow.models import additive
from topupflow.models.additive import AdditiveModel

_MIN_RISK = 1e-6


@cache
def _feature_columns() -> dict[str, Column]:
    return {
        "province": keys.province_label(),
        "hour_of_day": F.substring("request_id", stamps.DAY + 1, 2),
        "fee_band": fee_band(F.col("fee")),
    }


def fit_failure_model(orders: DataFrame) -> AdditiveModel:
    """Fit a logistic regression that predicts order failure."""
    label = (~F.col("success")).cast("double")
    return additive.fit(
        orders, _feature_columns(), label, (0.0, 1.0), LogisticRegression(tol=1e-5)
    )


def with_risk(orders: DataFrame, model: AdditiveModel) -> DataFrame:
    """Add ``risk``, the probability of failure. A province unseen in training contributes nothing to the score."""
    probability = F.least(
        F.greatest(1 / (1 + F.exp(-F.col("risk"))), F.lit(_MIN_RISK)),
        F.lit(1 - _MIN_RISK),
    )
    return model.with_score(orders, _feature_columns(), "risk").withColumn(
        "risk", probability
    )


def fit_duration_model(orders: DataFrame) -> AdditiveModel:
    """Fit a linear regression on the log of positive durations, rounded to steps of about 10%.

    Huber loss keeps the minority of queued orders from biasing the prediction away from the typical duration.
    """
    log_duration = F.rint(F.log("duration_ms") * 10) / 10
    return additive.fit(
        orders,
        _feature_columns(),
        log_duration,
        (7.0, 9.0),
        LinearRegression(loss="huber", tol=1e-4),
    )


def with_predicted_duration(orders: DataFrame, model: AdditiveModel) -> DataFrame:
    """Add ``predicted_ms``, the typical time to the first response."""
    return model.with_score(orders, _feature_columns(), "predicted_ms").withColumn(
        "predicted_ms", F.exp("predicted_ms")
    )

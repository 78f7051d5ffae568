"""Jobs that train the predictive models, score orders with the saved models, and publish forecasts."""

from abc import ABC, abstractmethod
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topupflow.functions import stamps
from topupflow.models import demand, predictions
from topupflow.models.additive import ModelStore
from topupflow.sinks.tables import AppendTable, DayPartitionedTable


def _starts_before(day: date) -> Column:
    """Match orders that start before ``day``. Comparing the ID's date prefix allows predicate pushdown."""
    return F.col("request_id") < f"{day:%Y%m%d}"


class StoredModel(ABC):
    """Base class for order models. Versions are saved in ``<output>/<name>`` and scores in ``<name>_scores``."""

    name: str

    def __init__(self, spark: SparkSession, output: str):
        self.store = ModelStore(spark, f"{output}/{self.name}")

    @abstractmethod
    def train(self, orders: DataFrame, before: date) -> None:
        """Fit the model on orders that start before the given day and save it as a new version."""

    @abstractmethod
    def score(self, orders: DataFrame, since: date) -> DataFrame:
        """Return the latest version's prediction and the actual outcome for each order on or after ``since``."""

    def publish_scores(self, orders: DataFrame, since: date) -> None:
        """Write the scores partitioned by order day, overwriting the affected partitions."""
        scores = self.score(orders, since).withColumn(
            "day", stamps.period_key(stamps.DAY)
        )
        DayPartitionedTable(
            orders.sparkSession, f"{self.store.path}_scores", scores.schema.toDDL()
        ).replace_days(scores)


class FailureRiskModel(StoredModel):
    """Predicts the probability that an order fails."""

    name = "failure_model"

    def train(self, orders: DataFrame, before: date) -> None:
        self.store.save(
            predictions.fit_failure_model(orders.filter(_starts_before(before)))
        )

    def score(self, orders: DataFrame, since: date) -> DataFrame:
        scored = predictions.with_risk(
            orders.filter(~_starts_before(since)), self.store.load()
        )
        return scored.select(
            "request_id", "province", (~F.col("success")).alias("failed"), "risk"
        )


class WaitingTimeModel(StoredModel):
    """Predicts order duration. Non-positive durations indicate clock skew and are excluded."""

    name = "duration_model"

    def train(self, orders: DataFrame, before: date) -> None:
        training_orders = orders.filter(
            _starts_before(before) & (F.col("duration_ms") > 0)
        )
        self.store.save(predictions.fit_duration_model(training_orders))

    def score(self, orders: DataFrame, since: date) -> DataFrame:
        scoring_orders = orders.filter(
            ~_starts_before(since) & (F.col("duration_ms") > 0)
        )
        scored = predictions.with_predicted_duration(scoring_orders, self.store.load())
        return scored.select("request_id", "province", "duration_ms", "predicted_ms")


def publish_forecast(orders: DataFrame, first_day: date, output: str) -> DataFrame:
    """Idempotently append the forecast for the week starting ``first_day`` to ``<output>/forecasts`` and return it."""
    schema = "province string, hour string, actual bigint, forecast double"
    week = f"{first_day:%Y%m%d}"
    forecasts = AppendTable(orders.sparkSession, f"{output}/forecasts", schema)
    forecasts.append(
        demand.forecast_week(demand.count_hourly_orders(orders), first_day), week
    )
    return forecasts.read([week])

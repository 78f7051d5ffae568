"""Additive models over categorical features: fitted with MLlib, stored as a table and scored with joins."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topupflow.operators.reuse import (
    create_local_dataframe,
    materialize_lookup,
    materialize,
)
from topupflow.sinks.keyed import SnapshotTable

_EFFECTS_SCHEMA = "trait string, level string, effect double"
_MAX_LEVELS = 2**31 - 1

# Shrinks the effects of rare levels toward zero; the regularization weakens as the row count grows.
_PRIOR_STRENGTH = 4.0


@dataclass(frozen=True)
class AdditiveModel:
    intercept: float
    effects: DataFrame
    """The ``effect`` of each feature (``trait``) and ``level`` seen in training, such as ``hour_of_day`` and ``09``."""

    def with_score(
        self, df: DataFrame, features: Mapping[str, Column], output_col: str
    ) -> DataFrame:
        """Add ``output_col``, the intercept plus the effects of the row's levels. Unseen levels contribute zero."""
        scored_df = df.withColumn(output_col, F.lit(self.intercept))
        for feature, level in features.items():
            level_effects = self.effects.filter(F.col("trait") == feature).selectExpr(
                "level AS _level", "effect AS _effect"
            )
            scored_df = scored_df.withColumn("_level", level).join(
                level_effects, "_level", "left"
            )
            scored_df = scored_df.withColumn(
                output_col, F.col(output_col) + F.coalesce("_effect", F.lit(0.0))
            ).drop("_level", "_effect")
        return scored_df


def fit(
    df: DataFrame,
    features: Mapping[str, Column],
    label: Column,
    prior_labels: tuple[float, float],
    estimator: LogisticRegression | LinearRegression,
) -> AdditiveModel:
    """Fit an additive model of ``label`` on categorical features, whose levels must be non-null strings.

    Rows with identical features and label are aggregated into one weighted row, so solver iterations cost the
    same at any data volume. One pseudo-observation per prior label keeps the fit defined on empty or constant data.
    """
    counts = df.groupBy(
        *(level.alias(name) for name, level in features.items()), label.alias("label")
    ).count()
    tokens = F.array(*(F.concat(F.lit(f"{name}="), name) for name in features))
    prior_rows = [(["prior="], value, 1) for value in prior_labels]
    training_df = create_local_dataframe(
        df.sparkSession, prior_rows, "words array<string>, label double, count bigint"
    )
    training_df = materialize(
        training_df.union(counts.select(tokens, "label", "count")).hint("rebalance")
    )

    encoder = CountVectorizer(
        inputCol="words", outputCol="features", vocabSize=_MAX_LEVELS
    ).fit(training_df)
    estimator.setWeightCol("count").setStandardization(False)
    estimator.setRegParam(_PRIOR_STRENGTH / training_df.agg(F.sum("count")).first()[0])
    model = estimator.fit(encoder.transform(training_df))
    effects = [
        (*token.split("=", 1), float(effect))
        for token, effect in zip(encoder.vocabulary, model.coefficients)
    ]
    return AdditiveModel(
        model.intercept,
        create_local_dataframe(df.sparkSession, effects, _EFFECTS_SCHEMA).filter(
            "trait <> 'prior'"
        ),
    )


class ModelStore:
    """Stores each version of a model as a table of effects. The row with a null ``trait`` holds the intercept."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.path = path
        self.table = SnapshotTable(spark, path, _EFFECTS_SCHEMA)

    def is_empty(self) -> bool:
        return self.table.next_batch() == 0

    def save(self, model: AdditiveModel) -> None:
        intercept = create_local_dataframe(
            self._spark, [(None, None, model.intercept)], _EFFECTS_SCHEMA
        )
        self.table.replace(
            intercept.union(model.effects).hint("rebalance"), self.table.next_batch()
        )

    def load(self) -> AdditiveModel:
        """Load the latest version. Its effects are broadcast if small enough, and shuffle-joined otherwise."""
        if self.is_empty():
            raise FileNotFoundError(f"no model has been saved in {self.path}")
        snapshot = materialize_lookup(self.table.read())
        return AdditiveModel(
            snapshot.filter("trait IS NULL").first().effect,
            snapshot.filter("trait IS NOT NULL"),
        )

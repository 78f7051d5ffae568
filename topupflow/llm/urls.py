"""Rule-based URL filtering, with a fallback character-level model trained on the rules' verdicts.

All URL processing uses built-in Spark functions.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal, NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topupflow.llm.markov import MarkovPair
from topupflow.operators.columns import unique_column_name
from topupflow.operators.reuse import materialize
from topupflow.operators.skew import salted_join

ALLOW, BLOCK = "allow", "block"

_HOST_PATH_REGEX = "://([^/?#]*)([^?#]*)"
_NEWTON_STEPS = 50
_PRIOR_WEIGHT = 0.01


class UrlRule(NamedTuple):
    """Matches URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _url() -> Column:
    return F.coalesce("url", F.lit(""))


def _url_key() -> Column:
    return F.unhex(F.md5(_ascii_lower(_url())))


def apply_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Add ``host``, ``path``, and the longest matching ``rule`` and its ``verdict`` (both null if none matches).

    The host follows the first ``://`` and is ASCII-lowercased. A null URL, or one without ``://``,
    has an empty host and path. Among rules of equal length, the first listed takes precedence.
    """
    host, path = (F.regexp_extract(_url(), _HOST_PATH_REGEX, group) for group in (1, 2))
    rule_matches = [
        F.when(
            F.concat(F.lit("."), "host").endswith(f".{rule.host}")
            & F.col("path").startswith(rule.path),
            F.array(F.lit(rule.host + rule.path), F.lit(rule.verdict)),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    longest_match = F.coalesce(*rule_matches, F.lit(None).cast("array<string>"))
    parsed_df = pages.withColumns({"host": _ascii_lower(host), "path": path})
    return parsed_df.withColumns(
        {"rule": longest_match[0], "verdict": longest_match[1]}
    )


def fit_platt_scaling(
    histogram: Sequence[tuple[float, bool, int]],
) -> tuple[float, float]:
    """Fit the slope and intercept that map a score to log odds, given counts per score and class.

    A weak prior leaves the score unchanged when the counts are uninformative.
    """
    scores, rejected, counts = np.array(histogram, np.float64).reshape(-1, 3).T
    num_rejected = counts @ rejected
    num_accepted = counts @ (1 - rejected)
    targets = np.where(
        rejected, (num_rejected + 1) / (num_rejected + 2), 1 / (num_accepted + 2)
    )
    features = np.column_stack([scores, np.ones_like(scores)])
    prior = np.array([1.0, 0.0])
    weights = np.zeros(2) if num_rejected and num_accepted else prior
    for _ in range(_NEWTON_STEPS if num_rejected and num_accepted else 0):
        probs = (1 + np.tanh(features @ weights / 2)) / 2
        gradient = features.T @ (counts * (probs - targets)) + _PRIOR_WEIGHT * (
            weights - prior
        )
        hessian = features.T * (
            counts * probs * (1 - probs)
        ) @ features + _PRIOR_WEIGHT * np.eye(2)
        weights = weights - np.linalg.solve(hessian, gradient) / 2
    return float(weights[0]), float(weights[1])


@dataclass(frozen=True)
class UrlModel:
    """Character-level models of accepted and rejected URLs, with score calibration parameters."""

    models: MarkovPair
    slope: float
    intercept: float

    @classmethod
    def fit(
        cls,
        labeled_df: DataFrame,
        order: int = 4,
        min_context_count: int = 2,
        calibration_fraction: float = 0.2,
    ) -> "UrlModel | None":
        """Train on each distinct ``url`` with a ``verdict``; return None unless the training split has both classes.

        A fraction of the URLs, selected by hash, is held out from training to calibrate the score.
        """
        examples = materialize(
            labeled_df.filter(F.col("verdict").isNotNull())
            .select(
                _url_key().alias("key"),
                _ascii_lower(_url()).alias("text"),
                (F.col("verdict") == BLOCK).alias("rejected"),
            )
            .distinct()
        )
        is_holdout = (
            F.pmod(F.xxhash64("key"), F.lit(1000)) < 1000 * calibration_fraction
        )
        training_df = examples.filter(~is_holdout)
        calibration_df = examples.filter(is_holdout)
        if not training_df.agg(F.bool_or("rejected") & ~F.bool_and("rejected")).first()[
            0
        ]:
            return None
        models = MarkovPair.fit(training_df, order, min_context_count)
        scores = models.score(
            calibration_df.withColumn("key", F.struct("key", "rejected"))
        )
        # Scores are a few nats per character, so rounding keeps the collected histogram small for any number of URLs.
        return cls(
            models,
            *fit_platt_scaling(
                sorted(
                    scores.groupBy(F.round("score", 2), "key.rejected")
                    .count()
                    .collect()
                )
            ),
        )

    def with_scores(self, pages: DataFrame) -> DataFrame:
        """Add ``score`` and the calibrated probability ``block_chance``. Each distinct URL is scored once."""
        join_key = unique_column_name("key", pages)
        url_counts = materialize(
            pages.groupBy(
                _url_key().alias("key"), _ascii_lower(_url()).alias("text")
            ).count()
        )
        scores = self.models.score(
            url_counts.filter(F.col("text") != "")
        ).withColumnRenamed("key", join_key)
        keyed_df = pages.drop("score").withColumn(join_key, _url_key())
        scored_df = salted_join(
            keyed_df,
            scores,
            join_key,
            counts=url_counts.withColumnRenamed("key", join_key),
            how="left",
        ).drop(join_key)
        return scored_df.withColumn(
            "block_chance",
            1 / (1 + F.exp(-self.slope * F.col("score") - self.intercept)),
        )


def filter_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    model: UrlModel | None = None,
    block_threshold: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``score`` and ``block_chance`` for each ``url``.

    A matching rule determines the verdict. Otherwise, a URL is blocked if its ``block_chance`` is
    strictly above ``block_threshold``. If no ``model`` is given, one is trained on the pages
    that match a rule.

    Null or empty URLs have a null score, as do all URLs if the rules do not yield examples of both
    verdicts. Unscored URLs default to allowed. Duplicate rows each get a result but count once in training.
    An empty input produces an empty result.
    """
    labeled_df = apply_rules(pages, rules)
    model = model or UrlModel.fit(labeled_df)
    null_score = F.lit(None).cast("double")
    scored_df = (
        model.with_scores(labeled_df)
        if model
        else labeled_df.withColumns({"score": null_score, "block_chance": null_score})
    )
    model_verdict = F.when(F.col("block_chance") > block_threshold, BLOCK).otherwise(
        ALLOW
    )
    return scored_df.withColumn("verdict", F.coalesce("verdict", model_verdict))

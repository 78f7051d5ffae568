"""Two character-level language models, for accepted and rejected strings, stored as DataFrames.

Both are variable-order Markov models with Witten-Bell smoothing: a character's conditional probability
interpolates the counts observed for its context with the next lower-order estimate, and rare contexts
back off to the lower order entirely. Only built-in Spark functions run on the executors.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topupflow.operators.reuse import materialize

_CLASSES = ("accepted", "rejected")
_START, _END = "\x02", "\x03"
# Uniform base probability that the unigram estimate is interpolated with.
_UNSEEN_PROBABILITY = 1 / 256
# Log ratios are summed as integer multiples of this value, so results are independent of summation order.
_RESOLUTION = 1e-9


def _char_ngrams(text: Column, order: int) -> Column:
    """Extract the character n-grams of length ``order + 1``, padding the text with start and end markers."""
    padded = F.concat(F.lit(_START * order), text, F.lit(_END))
    return F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{order + 1}}}))."), 1)


@dataclass(frozen=True)
class MarkovPair:
    """Per-class Markov models: ``shares`` holds discounted n-gram probabilities, ``escapes`` context backoff weights."""

    order: int
    shares: DataFrame
    escapes: DataFrame

    @classmethod
    def fit(
        cls, training_df: DataFrame, order: int, min_context_count: int
    ) -> "MarkovPair":
        """Fit both models by counting n-grams of every order in ``text``, using ``rejected`` as the label."""
        is_rejected = F.col("rejected")
        max_order_counts_df = (
            training_df.select(
                F.explode(_char_ngrams(F.col("text"), order)).alias("gram"), "rejected"
            )
            .groupBy("gram")
            .agg(
                F.count_if(~is_rejected).alias("accepted"),
                F.count_if(is_rejected).alias("rejected"),
            )
        )
        suffixes = F.array(
            *(F.right("gram", F.lit(length + 1)) for length in range(order + 1))
        )
        counts_df = materialize(
            max_order_counts_df.withColumn("gram", F.explode(suffixes))
            .groupBy("gram")
            .agg(*(F.sum(name).alias(name) for name in _CLASSES))
            .withColumn("context", F.left("gram", F.length("gram") - 1))
        )
        agg_exprs = []
        for name in _CLASSES:
            distinct_successors = F.count_if(F.col(name) > 0)
            denominator = F.when(
                F.sum(name) >= min_context_count, F.sum(name) + distinct_successors
            )
            agg_exprs += [
                denominator.alias(f"{name}_mass"),
                (distinct_successors / denominator).alias(f"{name}_escape"),
            ]
        contexts_df = materialize(counts_df.groupBy("context").agg(*agg_exprs))
        probs_df = counts_df.join(contexts_df, "context").select(
            "gram",
            *(
                (F.col(name) / F.col(f"{name}_mass")).alias(f"{name}_share")
                for name in _CLASSES
            ),
        )
        return cls(
            order,
            materialize(probs_df),
            contexts_df.select("context", *(f"{name}_escape" for name in _CLASSES)),
        )

    def _with_log_ratios(self, ngrams_df: DataFrame) -> DataFrame:
        smoothed_df = ngrams_df.withColumns(
            {name: F.lit(_UNSEEN_PROBABILITY) for name in _CLASSES}
        )
        for length in range(self.order + 1):
            probs_df = self.shares.filter(
                F.length("gram") == length + 1
            ).withColumnRenamed("gram", "ending")
            backoff_df = self.escapes.filter(F.length("context") == length)
            join_keys = {
                "ending": F.right("gram", F.lit(length + 1)),
                "context": F.substring("gram", -length - 1, length),
            }
            interpolated_probs = (
                F.coalesce(f"{name}_share", F.lit(0.0))
                + F.coalesce(f"{name}_escape", F.lit(1.0)) * F.col(name)
                for name in _CLASSES
            )
            # Broadcast the lowest-order tables: their keys are the most skewed, and the Unicode range bounds their size.
            smoothed_df = (
                smoothed_df.withColumns(join_keys)
                .join(
                    F.broadcast(probs_df) if length == 0 else probs_df, "ending", "left"
                )
                .join(
                    F.broadcast(backoff_df) if length <= 1 else backoff_df,
                    "context",
                    "left",
                )
                .select(
                    *ngrams_df.columns,
                    *(
                        prob.alias(name)
                        for prob, name in zip(interpolated_probs, _CLASSES)
                    ),
                )
            )
        log_ratio = F.round(
            F.log(F.col("rejected") / F.col("accepted")) / _RESOLUTION
        ).cast("bigint")
        return smoothed_df.select(*ngrams_df.columns, log_ratio.alias("log_ratio"))

    def score(
        self, texts_df: DataFrame, max_broadcast_ngrams: int = 500_000
    ) -> DataFrame:
        """Return a ``score`` per ``key``: the mean per-character log-likelihood ratio (rejected / accepted) of its ``text``.

        Each distinct n-gram is looked up once. Those with a relative frequency of at least ``1 / max_broadcast_ngrams``
        are broadcast, which caps the broadcast at ``max_broadcast_ngrams`` rows. Only the rest are shuffled, avoiding hot keys.
        """
        ngrams_df = texts_df.select(
            "key", F.explode(_char_ngrams(F.col("text"), self.order)).alias("gram")
        )
        ratios_df = materialize(
            self._with_log_ratios(ngrams_df.groupBy("gram").count())
        )
        is_common = (
            F.col("count")
            >= (ratios_df.agg(F.sum("count")).first()[0] or 0) / max_broadcast_ngrams
        )
        common_df = F.broadcast(ratios_df.filter(is_common))
        rare_df = ratios_df.filter(~is_common)
        scored_df = ngrams_df.join(common_df, "gram").union(
            ngrams_df.join(common_df, "gram", "left_anti").join(rare_df, "gram")
        )
        return scored_df.groupBy("key").agg(
            (F.sum("log_ratio") * _RESOLUTION / F.count("*")).alias("score")
        )

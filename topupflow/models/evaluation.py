"""Model evaluation metrics, used to decide when to retrain."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topupflow.functions import stamps
from topupflow.operators.ordered import running_sums
from topupflow.operators.reuse import materialize

_RISK_BLOCKS = 1000


def _log_loss_term(count: Column, probability: Column) -> Column:
    return F.when(count > 0, -count * F.log(probability)).otherwise(0.0)


def evaluate_daily_risk(predictions: DataFrame) -> DataFrame:
    """Evaluate ``risk`` against the ``failed`` label per order day, excluding unlabelled orders.

    A large gap between ``expected_failures`` and ``failures`` indicates base rate drift. ``flat_log_loss``
    is the loss of the day's best constant prediction, a baseline that a useful model beats. ``auc`` is the
    exact area under the ROC curve, computed from a risk histogram, and is null on days with only one class.
    """
    failures = F.col("failures")
    successes = F.col("successes")
    risk = F.col("risk")
    histogram = materialize(
        predictions.filter(F.col("failed").isNotNull())
        .groupBy(stamps.period_key(stamps.DAY).alias("day"), "risk")
        .agg(
            F.count_if("failed").alias("failures"),
            F.count_if(~F.col("failed")).alias("successes"),
        )
    )
    cumulative = running_sums(
        histogram,
        ["day"],
        ["risk"],
        F.floor(risk * _RISK_BLOCKS),
        {"no_riskier": successes},
    )
    orders = F.sum(failures + successes)
    failed = F.sum(failures)
    succeeded = F.sum(successes)
    concordant_pairs = F.sum(failures * (F.col("no_riskier") - successes / 2))
    return cumulative.groupBy("day").agg(
        orders.alias("orders"),
        failed.alias("failures"),
        F.sum((failures + successes) * risk).alias("expected_failures"),
        (
            F.sum(_log_loss_term(failures, risk) + _log_loss_term(successes, 1 - risk))
            / orders
        ).alias("log_loss"),
        (
            sum(_log_loss_term(count, count / orders) for count in (failed, succeeded))
            / orders
        ).alias("flat_log_loss"),
        F.try_divide(concordant_pairs, failed.cast("double") * succeeded).alias("auc"),
    )

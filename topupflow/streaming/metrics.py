"""Running metrics for the live dashboard, each defined as a set of sums per grouping key."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topupflow.functions import checks, stamps
from topupflow.functions.money import money_sum
from topupflow.operators.totals import merge_totals


@cache
def measures() -> dict[str, Column]:
    """Return the aggregate expressions shared by all metrics, to be applied after validation.

    ``outcomes`` and ``good_outcomes`` only require a result code. All other measures except
    ``notifications`` include valid notifications only.
    """
    is_notification = checks.is_notification()
    is_success = F.col("success")
    is_valid = F.col("reason").isNull()
    return {
        "notifications": F.count_if(is_notification),
        "outcomes": F.count_if(is_notification & checks.has_result()),
        "good_outcomes": F.count_if(is_notification & is_success),
        "orders": F.count_if(is_valid),
        "successes": F.count_if(is_valid & is_success),
        "failures": F.count_if(is_valid & ~is_success),
        "amount": money_sum(F.when(is_valid, F.col("amount"))),
        "whole_amount": F.sum(F.when(is_valid, F.col("amount").try_cast("bigint"))),
        "duration_units": F.sum(
            F.when(is_valid & is_success, stamps.duration_units(F.col("duration_ms")))
        ),
    }


@dataclass(frozen=True, eq=False)
class Metric:
    name: str
    keys: tuple[str, ...]
    """Grouping keys: any of ``day``, ``hour``, ``province`` and ``row_key`` (``hour--province``)."""
    sums: Mapping[str, str]
    """Mapping from output column name to measure name."""
    listed_if: str = "orders"
    """The measure that must be greater than 0 for a key to appear in the output."""
    ratios: Mapping[str, tuple[str, str]] = field(default_factory=dict)
    """Mapping from ratio column name to its numerator and denominator columns in ``sums``."""

    @property
    def needs_valid_notifications(self) -> bool:
        return self.listed_if != "outcomes"

    @property
    def needs_dictionary(self) -> bool:
        return "province" in self.keys or "row_key" in self.keys

    @property
    def is_hourly(self) -> bool:
        """Whether the key is prefixed by the hour, in which case the table grows without bound."""
        return self.keys[:1] in (("hour",), ("row_key",))

    @property
    def schema(self) -> str:
        sum_fields = (
            f"{column} {'double' if measure == 'amount' else 'bigint'}"
            for column, measure in self.sums.items()
        )
        return ", ".join(
            [
                *(f"{key} string" for key in self.keys),
                *sum_fields,
                *(f"{name} double" for name in self.ratios),
            ]
        )

    def combine(self, df: DataFrame) -> DataFrame:
        """Sum stored rows and increments by key, then recompute the ratios."""
        ratios = {
            name: F.col(numerator) / F.col(denominator)
            for name, (numerator, denominator) in self.ratios.items()
        }
        return merge_totals(df, self.keys, list(self.sums)).withColumns(ratios)

    def increments(self, summary: DataFrame) -> DataFrame:
        """Compute per-key increments from a batch's measures aggregated by hour and province."""
        columns = (
            F.col(measure).alias(column) for column, measure in self.sums.items()
        )
        return self.combine(
            summary.filter(F.col(self.listed_if) > 0).select(*self.keys, *columns)
        )


def _build_identity_mapping(*names: str) -> dict[str, str]:
    return {name: name for name in names}


DAILY_AMOUNT = Metric("daily_amount", ("day",), {"amount": "whole_amount"})
DAILY_SUCCESSES = Metric(
    "daily_successes", ("day",), _build_identity_mapping("successes", "amount")
)
HOURLY_SUCCESSES = Metric(
    "hourly_successes", ("hour",), _build_identity_mapping("successes")
)
HOURLY_AMOUNT = Metric("hourly_amount", ("hour",), _build_identity_mapping("amount"))
HOURLY_ORDERS = Metric(
    "hourly_orders",
    ("hour",),
    _build_identity_mapping("orders", "amount", "duration_units"),
)
FAILURES = Metric(
    "failures", ("row_key",), _build_identity_mapping("failures"), listed_if="failures"
)
NATIONAL_TOTALS = Metric(
    "national_totals",
    (),
    _build_identity_mapping(
        "notifications", "orders", "successes", "failures", "amount"
    ),
    listed_if="notifications",
)
PROVINCE_SUCCESSES = Metric(
    "province_successes",
    ("province",),
    {"successes": "good_outcomes"},
    listed_if="outcomes",
)
PROVINCE_RATES = Metric(
    "province_rates",
    ("province",),
    {"orders": "outcomes", "successes": "good_outcomes"},
    listed_if="outcomes",
    ratios={"success_rate": ("successes", "orders")},
)

DASHBOARD_METRICS = (
    DAILY_AMOUNT,
    HOURLY_SUCCESSES,
    HOURLY_AMOUNT,
    FAILURES,
    PROVINCE_SUCCESSES,
)
ALL_METRICS = (
    *DASHBOARD_METRICS,
    DAILY_SUCCESSES,
    HOURLY_ORDERS,
    NATIONAL_TOTALS,
    PROVINCE_RATES,
)

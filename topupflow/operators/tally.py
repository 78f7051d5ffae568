"""Compute totals and rejected records in a single pass over the input."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topupflow.operators.reuse import cached


class Tally(NamedTuple):
    totals: DataFrame
    """The grouping keys, ``reason`` (null for valid records), the ``records`` count and the measures."""

    rejects: DataFrame
    """The raw columns of each rejected record, its ``reason`` and its number of ``copies``."""


@contextmanager
def tally(
    checked: DataFrame,
    keys: Sequence[str],
    measures: Sequence[Column],
    raw: Sequence[str],
) -> Iterator[Tally]:
    """Aggregate validated records and extract the rejected ones without parsing or caching them twice.

    Valid records are aggregated by key on the map side, while each distinct rejected record forms its
    own group. Only that small result is cached, for the duration of the ``with`` block.
    """
    is_rejected = F.col("reason").isNotNull()
    grouped = checked.groupBy(
        *keys, "reason", F.when(is_rejected, F.struct(*raw)).alias("_raw")
    )
    with cached(grouped.agg(F.count("*").alias("records"), *measures)) as summary:
        rejected_df = summary.filter(is_rejected).select(
            "_raw.*", "reason", F.col("records").alias("copies")
        )
        yield Tally(summary.drop("_raw"), rejected_df.hint("rebalance"))

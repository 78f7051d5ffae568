"""Additive aggregations shared by most tables and reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topupflow.functions.money import money_sum


def aggregate_outcomes(facts: DataFrame, *keys: Column | str) -> DataFrame:
    """Aggregate ``orders``, ``successes``, ``failures`` and recharged ``amount`` per key."""
    return facts.groupBy(*keys).agg(
        F.count("*").alias("orders"),
        F.count_if("success").alias("successes"),
        F.count_if(~F.col("success")).alias("failures"),
        money_sum("amount").alias("amount"),
    )


def count_distinct_ids(
    df: DataFrame, keys: Sequence[str], id_column: str, output_column: str
) -> DataFrame:
    """Return the exact count of distinct integer ids per key in ``output_column``.

    Each range of 64 ids is shuffled as one bitmap, so sequential ids shuffle far less data than
    with ``count_distinct``, and sparse ids shuffle no more.
    """
    id_bit = F.call_function(
        "shiftleft",
        F.lit(1).cast("bigint"),
        F.col(id_column).bitwiseAND(63).cast("int"),
    )
    bitmaps = df.groupBy(*keys, F.shiftright(id_column, 6)).agg(
        F.bit_or(id_bit).alias("_mask")
    )
    return bitmaps.groupBy(*keys).agg(F.sum(F.bit_count("_mask")).alias(output_column))


def merge_totals(
    totals: DataFrame, keys: Sequence[Column | str], measures: Sequence[str]
) -> DataFrame:
    """Sum partial totals per key, keeping column names. Doubles are summed as money; empty sums are 0."""
    column_types = dict(totals.dtypes)
    return totals.groupBy(*keys).agg(
        *(
            (
                money_sum(name)
                if column_types[name] == "double"
                else F.coalesce(F.sum(name), F.lit(0))
            ).alias(name)
            for name in measures
        )
    )

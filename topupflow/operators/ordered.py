"""Skew-resistant window operators that avoid processing a whole group in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topupflow.functions import stamps
from topupflow.operators.reuse import materialize

# Rows with unique integer keys are processed in blocks of at most 2 ** 16.
_BLOCK_BITS = 16


def top_n_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with the row number in ``place``.

    Spark also applies the rank limit map-side, so each task shuffles at most ``limit`` rows per group.
    """
    row_number = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    return df.withColumn("place", row_number).filter(F.col("place") <= limit)


def integer_block(key: str) -> Column:
    """Return a ``running_sums`` block id for an integer column that is unique within its group."""
    return F.shiftright(key, _BLOCK_BITS)


def with_range_blocks(df: DataFrame, *order: Column | str) -> DataFrame:
    """Add a ``block`` id by range partitioning evenly on ``order``, for keys with no natural blocks.

    Range boundaries are sampled, so the result is materialized to keep block ids stable across reads.
    """
    return materialize(
        df.repartitionByRange(*order).withColumn("block", F.spark_partition_id())
    )


def running_sums(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    block: Column,
    sums: Mapping[str, Column],
) -> DataFrame:
    """Add a column for each entry in ``sums`` with its cumulative sum per group, including the current row.

    ``block`` must be non-decreasing along ``order``. Each block is sorted and summed independently, starting
    from an offset row that holds the total of all preceding blocks. A skewed group can thus use one task
    per block, and only its block totals go to a single partition. ``df`` is read twice.
    """
    data_rows = df.withColumns({"_block": block, "_is_row": F.lit(True), **sums})
    preceding_blocks = (
        Window.partitionBy(*group)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_offsets = (
        data_rows.groupBy(*group, "_block")
        .agg(*(F.sum(name).alias(name) for name in sums))
        .withColumns(
            {
                "_is_row": F.lit(False),
                **{name: F.sum(name).over(preceding_blocks) for name in sums},
            }
        )
    )
    running_window = (
        Window.partitionBy(*group, "_block")
        .orderBy("_is_row", *order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        data_rows.unionByName(block_offsets, allowMissingColumns=True)
        .withColumns({name: F.sum(name).over(running_window) for name in sums})
        .filter("_is_row")
        .drop("_block", "_is_row")
    )


def with_global_row_number(df: DataFrame, sort_col: str) -> DataFrame:
    """Add ``place``, a 1-based global row number ordered by a string column. Blocks are two-character prefixes."""
    numbered = running_sums(
        df, [], [sort_col], F.substring(sort_col, 1, 2), {"place": F.lit(1)}
    )
    return numbered.select(*df.columns, F.col("place").cast("int"))


def merge_spans(
    spans: DataFrame, group: Sequence[str], gap_ms: int, aggregations: Sequence[Column]
) -> DataFrame:
    """Merge each group's ``first_ms .. last_ms`` intervals that are at most ``gap_ms`` apart.

    ``aggregations`` must keep their input column names and support re-aggregating partial results.
    Intervals that start in the same ``gap_ms`` time bucket always merge, so they are pre-aggregated before
    the shuffle and each group's window holds at most one row per bucket.
    """
    agg_exprs = [
        F.min("first_ms").alias("first_ms"),
        F.max("last_ms").alias("last_ms"),
        *aggregations,
    ]
    buckets = spans.groupBy(
        *group, stamps.time_bucket_index(F.col("first_ms"), gap_ms)
    ).agg(*agg_exprs)
    window = Window.partitionBy(*group).orderBy("first_ms")
    max_previous_end = F.max("last_ms").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        buckets.withColumn("_opens", F.col("first_ms") > max_previous_end + gap_ms)
        .withColumn("_span", F.count_if("_opens").over(window))
        .groupBy(*group, "_span")
        .agg(*agg_exprs)
        .drop("_span")
    )

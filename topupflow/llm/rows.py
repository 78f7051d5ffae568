"""Join keys and row indexing for corpus tables."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topupflow.operators.columns import unique_column_name
from topupflow.operators.reuse import create_local_dataframe, materialize

# monotonically_increasing_id stores the row index within a partition in this many low-order bits.
_ROW_INDEX_BITS = 33


def document_key() -> Column:
    """Build the document join key, which distinguishes different texts with a duplicate or null ``doc_id``."""
    # Keep the hash nullable to match its type when read back. Otherwise a join would cast it and shuffle again.
    return F.struct(
        "doc_id",
        F.when(F.col("text").isNotNull(), F.xxhash64("text")).alias("text_hash"),
    )


def add_row_index(
    df: DataFrame, order_by: Sequence[Column | str], index_col: str
) -> tuple[DataFrame, int]:
    """Add a contiguous, zero-based row index as ``index_col``, and return the DataFrame and its row count.

    Range partitions are sorted and written in parallel; only their row counts are collected to the driver.
    Ties are numbered in arbitrary order and can also be spread across partitions.
    """
    partition_col = unique_column_name("source", df)
    offset_col = unique_column_name("shift", df)
    partitioned_df = (
        df.withColumn(partition_col, F.spark_partition_id())
        .repartitionByRange(*order_by, partition_col)
        .drop(partition_col)
    )
    materialized_df = materialize(
        partitioned_df.sortWithinPartitions(*order_by).withColumn(
            index_col, F.monotonically_increasing_id()
        )
    )
    materialized_df = materialized_df.withColumn(
        partition_col, F.shiftright(index_col, _ROW_INDEX_BITS)
    )
    partition_sizes = sorted(materialized_df.groupBy(partition_col).count().collect())
    cumulative_counts = list(
        accumulate((size for _, size in partition_sizes), initial=0)
    )
    offsets = [
        (partition_id, start_index - (partition_id << _ROW_INDEX_BITS))
        for (partition_id, _), start_index in zip(partition_sizes, cumulative_counts)
    ]
    offsets_df = F.broadcast(
        create_local_dataframe(
            df.sparkSession, offsets, f"{partition_col} bigint, {offset_col} bigint"
        )
    )
    indexed_df = materialized_df.join(offsets_df, partition_col).withColumn(
        index_col, F.col(index_col) + F.col(offset_col)
    )
    return indexed_df.drop(partition_col, offset_col), cumulative_counts[-1]

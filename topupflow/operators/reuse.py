"""Caching and materialization helpers for reusing a DataFrame. All of them tolerate executor loss."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from topupflow import storage
from topupflow.session import unless_set

BROADCAST_MAX_ROWS = 100_000
BROADCAST_MAX_BYTES = 16 * 1024 * 1024

# A materialized table acts as a checkpoint, so upstream shuffle files can be deleted before garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# Let adaptive query execution coalesce the partitions of a small cached result, so downstream stages run fewer tasks.
_CACHE_REPARTITION_CONF = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}

Store = Callable[[DataFrame], DataFrame]
"""A function that writes a DataFrame to storage and reads it back."""


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of the ``with`` block. Lost partitions are recomputed."""
    with unless_set(rows.sparkSession, _CACHE_REPARTITION_CONF):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _write_and_reload(rows: DataFrame, path: str) -> DataFrame:
    spark = rows.sparkSession
    with unless_set(spark, _SHUFFLE_CLEANUP_CONF):
        rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to shared scratch storage and read it back, truncating its lineage."""
    return _write_and_reload(
        rows, f"{storage.create_scratch_dir(rows.sparkSession, 'stage')}/rows"
    )


@contextmanager
def staging(spark: SparkSession) -> Iterator[Store]:
    """Yield a function like ``materialize`` whose tables are deleted when the ``with`` block exits."""
    with storage.temporary_folder(spark, "stage") as staging_dir:
        table_ids = count()
        yield lambda rows: _write_and_reload(rows, f"{staging_dir}/{next(table_ids)}")


def _to_arrow_table(rows: Sequence[Sequence], schema: StructType) -> pa.Table:
    columns = list(zip(*rows)) or [()] * len(schema)
    return pa.table(
        [list(column) for column in columns], schema=to_arrow_schema(schema)
    )


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow so that its plan needs no Python workers."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_to_arrow_table(rows, struct_type), struct_type)


def _within_broadcast_limit() -> Column:
    return (
        F.coalesce(F.sum(F.octet_length(F.to_json(F.struct("*")))), F.lit(0))
        <= BROADCAST_MAX_BYTES
    )


def materialize_lookup(
    rows: DataFrame, max_rows: int = BROADCAST_MAX_ROWS
) -> DataFrame:
    """Eagerly snapshot a DataFrame for use in later joins.

    Row count and size are measured on the executors. Only a small table is collected to the driver and
    given a broadcast hint. A larger one is written to shared storage and uses a shuffle join.
    """
    is_small = (F.count("*") <= max_rows) & _within_broadcast_limit()
    (local_rows,) = (
        rows.limit(max_rows + 1)
        .agg(F.when(is_small, F.collect_list(F.struct("*"))))
        .collect()[0]
    )
    return (
        materialize(rows)
        if local_rows is None
        else F.broadcast(
            create_local_dataframe(rows.sparkSession, local_rows, rows.schema)
        )
    )


def broadcast_if_small(materialized_df: DataFrame) -> DataFrame | None:
    """Return a materialized table with a broadcast hint, or None if too large. Size is measured on the executors."""
    return (
        F.broadcast(materialized_df)
        if materialized_df.agg(_within_broadcast_limit()).first()[0]
        else None
    )


def materialize_for_join(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame to shared storage for a broadcast join if it is small, or a shuffle join otherwise."""
    materialized_df = materialize(rows)
    broadcast_df = broadcast_if_small(materialized_df)
    return materialized_df if broadcast_df is None else broadcast_df

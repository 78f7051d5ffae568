"""Helpers that increase parallelism for small jobs and inputs with few partitions."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession


def repartition_if_needed(
    df: DataFrame, id_col: str, batch_df: DataFrame | None = None
) -> DataFrame:
    """Repartition across all cores if the input has too few partitions, as with a small or unsplittable file.

    Use this before parsing, which costs much more than the shuffle. Large inputs are returned unchanged.
    Hash partitioning on a unique ``id_col`` avoids the sort Spark needs for a deterministic round-robin shuffle.
    A stream does not expose its partition count, so for streams pass a ``batch_df`` over the same files.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = (df if batch_df is None else batch_df).rdd.getNumPartitions()
    return (
        df.repartition(num_cores, id_col) if num_partitions < 0.75 * num_cores else df
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> None:
    """Run independent Spark actions concurrently; wait for all, then raise the first failure, if any."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    for future in futures:
        future.result()

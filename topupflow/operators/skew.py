"""Salted join for data with skewed join keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topupflow.operators.columns import unique_column_name
from topupflow.operators.reuse import materialize_lookup

ROWS_PER_SALT = 256
MAX_SALTED_KEYS = 20_000


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    counts: DataFrame | None = None,
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which has one row per ``key``; ``how`` is ``inner`` or ``left``.

    ``counts`` (default: ``lookup_df``) provides the row count per key in a ``count`` column.
    Up to ``MAX_SALTED_KEYS`` of the hottest keys are salted across tasks, with the lookup row replicated
    for each salt. Keys beyond that limit each hold under ``1 / MAX_SALTED_KEYS`` of the rows and are not salted.
    The salt is derived from the input partition id, so it is stable across task retries.
    """
    num_salts_col = unique_column_name("ways", df, lookup_df)
    salt_col = unique_column_name("salt", df, lookup_df)
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hot_keys = materialize_lookup(
        (lookup_df if counts is None else counts)
        .filter(F.col("count") > ROWS_PER_SALT)
        .orderBy(F.desc("count"))
        .limit(MAX_SALTED_KEYS)
        .select(
            key,
            F.least(F.ceil(F.col("count") / ROWS_PER_SALT), F.lit(num_partitions))
            .cast("int")
            .alias(num_salts_col),
        )
    )
    num_salts = F.coalesce(num_salts_col, F.lit(1))
    salted_df = (
        df.withColumn(salt_col, F.spark_partition_id())
        .join(hot_keys, key, "left")
        .withColumn(salt_col, F.col(salt_col) % num_salts)
    )
    replicated_df = lookup_df.join(hot_keys, key, "left").withColumn(
        salt_col, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return (
        salted_df.drop(num_salts_col)
        .join(replicated_df.drop(num_salts_col), [key, salt_col], how)
        .drop(salt_col)
    )

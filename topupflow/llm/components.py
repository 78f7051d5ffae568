"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topupflow.operators.reuse import materialize
from topupflow.operators.skew import salted_join


def _aggregate_neighbourhoods(edges_df: DataFrame) -> DataFrame:
    """Compute each node's neighbourhood minimum (including itself) and parent and child counts, keyed by ``parent``."""
    endpoints_df = edges_df.select(
        F.posexplode(F.array("node", "parent")).alias("is_parent", "end"), "parent"
    )
    return endpoints_df.groupBy(F.col("end").alias("parent")).agg(
        F.min("parent").alias("smallest"),
        F.count_if(F.col("is_parent") == 0).alias("parents"),
        F.sum("is_parent").alias("count"),
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its parents to its minimum parent. Hubs have many children but few parents, limiting skew."""
    min_parent_df = edges_df.withColumn(
        "smallest", F.min("parent").over(Window.partitionBy("node"))
    )
    reparented_node = F.when(
        F.col("parent") == F.col("smallest"), F.col("node")
    ).otherwise(F.col("parent"))
    return min_parent_df.select(
        reparented_node.alias("node"), F.col("smallest").alias("parent")
    )


def find_component_roots(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` to its component's minimum node, ``root``, given edges from ``node`` to a smaller ``parent``.

    Root nodes have no output row. The edge count never increases, and the number of iterations is
    logarithmic in the component size. Each iteration is materialized to shared storage.
    """
    while True:
        edges_df = materialize(edges_df.select("node", "parent").distinct())
        nodes_df = materialize(_aggregate_neighbourhoods(edges_df))
        if nodes_df.filter(F.col("parents") + F.sign("count") > 1).isEmpty():
            return edges_df.withColumnRenamed("parent", "root")
        large_star_df = salted_join(edges_df, nodes_df, "parent").select(
            "node", F.col("smallest").alias("parent")
        )
        edges_df = _small_star(large_star_df)

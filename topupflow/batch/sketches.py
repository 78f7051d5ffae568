"""Approximate distinct order counts from stored sketches that can be merged across days and provinces."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topupflow.functions import stamps
from topupflow.functions.sketches import order_sketch
from topupflow.operators.provinces import with_province
from topupflow.sinks.tables import DayPartitionedTable


class OrderSketches:
    """Stores one HyperLogLog sketch of request IDs per province and log day."""

    def __init__(self, spark: SparkSession, output: str):
        schema = "province string, day string, records bigint, sketch binary"
        self.table = DayPartitionedTable(spark, f"{output}/order_sketches", schema)

    def rebuild(self, history: DataFrame, dictionary: DataFrame) -> None:
        """Overwrite the sketches for the log days present in ``history``."""
        sketches = (
            with_province(history.filter(F.col("request_id").isNotNull()), dictionary)
            .groupBy("province", F.col("logged_at").cast("date").alias("logged"))
            .agg(F.count("*").alias("records"), order_sketch().alias("sketch"))
        )
        self.table.replace_days(
            sketches.withColumn("day", stamps.format_time(F.col("logged"), stamps.DAY))
        )

    def estimates(self) -> DataFrame:
        """Roll up the sketch table into record counts and order estimates by province and day, province, and overall."""
        level = F.get(
            F.lit(["day", "province", "all"]),
            F.grouping("province") + F.grouping("day"),
        )
        return (
            self.table.read()
            .rollup("province", "day")
            .agg(
                level.alias("level"),
                F.sum("records").alias("records"),
                F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("orders"),
            )
            .select(
                "level",
                "province",
                F.col("day").alias("logged_day"),
                "records",
                "orders",
            )
        )

"""Readers for the platform's five Parquet source tables."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from topupflow.operators.orders import first_answers, sent_orders
from topupflow.operators.parallel import repartition_if_needed
from topupflow.operators.provinces import load_dictionary, with_province
from topupflow.operators.records import (
    RECORD_SCHEMA,
    requests_and_notifications,
    valid_notifications,
)
from topupflow.sources.topic import MESSAGE_SCHEMA, ParquetTopic

SCHEMAS = {
    "recharge_history": f"record_id bigint, logged_at timestamp_ntz, {RECORD_SCHEMA}",
    "topic_messages": MESSAGE_SCHEMA,
    "log_lines": "line_id bigint, file_name string, landed_at timestamp_ntz, line string",
    "province_lines": "line_no bigint, line string",
    "province_updates": "update_no bigint, effective_at timestamp_ntz, line string",
}


class DataFolder:
    """The source tables under ``path``, each a ``<name>.parquet`` file or directory, and common derived views."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.path}/{name}.parquet"
        )

    def create_views(self) -> None:
        """Register the five tables, the province dictionary and the validated records as temporary views."""
        for name in SCHEMAS:
            self.table(name).createOrReplaceTempView(name)
        for name in ("dictionary", "notifications", "orders", "sent_orders"):
            getattr(self, name).createOrReplaceTempView(name)

    @property
    def history(self) -> DataFrame:
        """Archived records, parsed into fields but not validated."""
        return self.table("recharge_history")

    @property
    def topic(self) -> ParquetTopic:
        return ParquetTopic(f"{self.path}/topic_messages.parquet")

    @property
    def topic_messages(self) -> DataFrame:
        """Topic messages as a batch DataFrame, repartitioned if needed for parallel parsing."""
        return repartition_if_needed(self.table("topic_messages"), "message_id")

    @property
    def log_lines(self) -> DataFrame:
        """Log lines, repartitioned if needed for parallel parsing."""
        return repartition_if_needed(self.table("log_lines"), "line_id")

    @cached_property
    def dictionary(self) -> DataFrame:
        return load_dictionary(self.table("province_lines"))

    @property
    def notifications(self) -> DataFrame:
        """Valid archived notifications with their derived columns and province, including duplicates."""
        return with_province(valid_notifications(self.history), self.dictionary)

    @property
    def orders(self) -> DataFrame:
        """The first valid notification for each archived order, enriched with its province."""
        return with_province(
            first_answers(valid_notifications(self.history)), self.dictionary
        )

    @property
    def sent_orders(self) -> DataFrame:
        """Archived order requests, with or without a response, enriched with their province."""
        return with_province(
            sent_orders(requests_and_notifications(self.history)), self.dictionary
        )

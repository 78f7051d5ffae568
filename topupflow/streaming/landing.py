"""Ingestion jobs that land the topic's messages or track their offsets, rather than compute business metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from topupflow import storage
from topupflow.functions import checks, stamps
from topupflow.operators.records import RECORD_SCHEMA, validate_records, parse_records
from topupflow.operators.reuse import cached, create_local_dataframe
from topupflow.sinks.keyed import KeyedTable
from topupflow.sinks.tables import AppendTable, DatedAppendTable
from topupflow.sources.topic import ReadOptions
from topupflow.streaming.counters import QUARANTINE_SCHEMA
from topupflow.streaming.intake import TriggerConfig
from topupflow.streaming.job import MicroBatchJob, StreamJob


class DeadLetterJob(MicroBatchJob):
    """Appends valid notifications to ``clean`` and invalid messages to ``dead_letters``."""

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.dead_letters = DatedAppendTable(
            spark, f"{output}/dead_letters", QUARANTINE_SCHEMA
        )
        clean_schema = f"message_id bigint, arrived_at timestamp_ntz, {RECORD_SCHEMA}"
        self.clean = DatedAppendTable(spark, f"{output}/clean", clean_schema)

    def process(self, messages: DataFrame, batch_id: int) -> None:
        is_rejected = F.col("reason").isNotNull()
        validated = (
            validate_records(messages, "payload", checks.notification_fault())
            .filter(F.col("service_name").isNull() | checks.is_notification())
            .withColumn("payload", F.when(is_rejected, F.col("payload")))
        )
        with cached(validated):
            self.clean.append(validated.filter(~is_rejected), batch_id)
            self.dead_letters.append(
                validated.filter(is_rejected).hint("rebalance"), batch_id
            )

    def read(self) -> DataFrame:
        return self.dead_letters.read()


class TopicArchiveJob(StreamJob):
    """Archives each payload as a text line under ``logs/arrival_day=<day>``, where the log reports can read it."""

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.log_folder = f"{output}/logs"

    def _writer(self, messages: DataFrame, progress_dir: str) -> DataStreamWriter:
        lines = messages.filter(F.col("payload").isNotNull()).select(
            F.replace(
                F.replace("payload", F.lit("\r"), F.lit(" ")), F.lit("\n"), F.lit(" ")
            ).alias("value"),
            stamps.format_time(F.col("arrived_at").cast("date"), stamps.DAY).alias(
                "arrival_day"
            ),
        )
        return (
            lines.writeStream.format("text")
            .partitionBy("arrival_day")
            .option("path", self.log_folder)
        )

    def read(self) -> DataFrame:
        """Return the line and byte counts for each archived day."""
        schema = "value string, arrival_day string"
        if storage.glob(self.spark, f"{self.log_folder}/arrival_day=*"):
            lines = self.spark.read.schema(schema).text(self.log_folder)
        else:
            lines = create_local_dataframe(self.spark, [], schema)
        return lines.groupBy("arrival_day").agg(
            F.count("*").alias("line_count"),
            F.sum(F.octet_length("value")).alias("byte_count"),
        )


def _get_latest_offsets(ranges: DataFrame) -> DataFrame:
    return ranges.groupBy("shard").agg(
        F.max("until_offset").alias("until_offset"), F.max("batch_no").alias("batch_no")
    )


class OffsetTrackingJob(MicroBatchJob):
    """Consumes the topic in rate-limited batches and records each batch's offset ranges and counts.

    In live mode, the job reads one batch per trigger. In drain mode, it reads one batch per core at a time
    and commits that offset range before reading the next. Offsets that arrive after higher ones were
    consumed get their own batch, so no message is skipped.
    """

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        schema = (
            "batch_no bigint, shard bigint, from_offset bigint, until_offset bigint, "
            "messages bigint, notifications bigint"
        )
        self.ledger = AppendTable(spark, f"{output}/ledger", schema)
        self.positions = KeyedTable(
            spark,
            f"{output}/positions",
            "shard bigint, until_offset bigint, batch_no bigint",
            _get_latest_offsets,
        )

    def _intake(self, progress_dir: str, trigger_config: TriggerConfig) -> ReadOptions:
        if not trigger_config.shard_cap:
            raise ValueError(
                "the ledger records capped batches, so the pace needs a shard rate"
            )
        batches_per_trigger = (
            self.spark.sparkContext.defaultParallelism if trigger_config.drain else 1
        )
        return ReadOptions(
            progress_dir,
            trigger_config.shard_cap,
            caps_per_delivery=batches_per_trigger,
        )

    def process(self, messages: DataFrame, batch_id: int) -> None:
        # Sources without segments produce one rate-limited batch per trigger.
        batch_no = (
            F.col("segment")
            if "segment" in messages.columns
            else F.lit(batch_id).cast("bigint")
        )
        ranges = (
            parse_records(messages, "payload")
            .groupBy(batch_no.alias("batch_no"), "shard")
            .agg(
                F.min("shard_offset").alias("from_offset"),
                (F.max("shard_offset") + 1).alias("until_offset"),
                F.count("*").alias("messages"),
                F.count_if(checks.is_notification()).alias("notifications"),
            )
        )
        self.ledger.append(ranges, batch_id)
        self.positions.merge(
            _get_latest_offsets(self.ledger.read([batch_id])), batch_id
        )

    def read(self) -> DataFrame:
        return self.ledger.read()

"""Streaming sources for the message topic: Kafka, or Parquet files that mirror it."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import NamedTuple, Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from topupflow import storage
from topupflow.functions import stamps
from topupflow.operators.parallel import repartition_if_needed
from topupflow.operators.reuse import materialize_lookup
from topupflow.sources import segments

MESSAGE_SCHEMA = "message_id bigint, shard bigint, shard_offset bigint, arrived_at timestamp_ntz, payload string"

# Kafka has no message IDs, so they are derived from the offset, with this many low bits for the partition number.
_SHARD_BITS = 16

_BATCH_BYTES_PER_CORE = 512 * 1024 * 1024
# A job that requires ordered input may buffer an entire micro-batch in state before the watermark advances.
_ORDERED_BATCH_BYTES = 1024 * 1024 * 1024

# By default, Spark ignores new files modified more than a week before the newest file.
_MAX_FILE_AGE = "36500d"


def target_batch_bytes(spark: SparkSession) -> int:
    """Return a micro-batch size that keeps all cores busy while bounding cached data and work lost on failure."""
    return _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism


@dataclass(frozen=True)
class ReadOptions:
    """Options that control how a job reads its source."""

    progress: str
    """The job's progress directory, where the source may also store its own files."""
    shard_cap: int | None = None
    in_arrival_order: bool = False
    caps_per_delivery: int = 1


class Feed(NamedTuple):
    messages: DataFrame
    sorter: DataStreamWriter | None = None
    """An upstream query that produces the messages. It must run before or alongside the job's query."""


class Topic(Protocol):
    def open(self, spark: SparkSession, read_opts: ReadOptions) -> Feed:
        """Stream messages from the earliest offset, honoring ``read_opts`` as far as the source allows."""


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema: str,
    file_format: str = "parquet",
    **limits: int,
) -> DataFrame:
    """Stream a file or directory that may not exist yet. Spark only allows this if the path is a glob pattern."""
    parent, separator, name = path.rstrip("/").rpartition("/")
    reader = spark.readStream.schema(schema).options(maxFileAge=_MAX_FILE_AGE, **limits)
    return reader.load(f"{parent}{separator}{{{name}}}", file_format)


def _strip_uri_scheme(uri_col: str) -> Column:
    return F.regexp_replace(uri_col, r"^\w+:/+", "")


@dataclass(frozen=True)
class ParquetTopic:
    """A topic backed by a Parquet file or an append-only directory of Parquet files.

    Jobs that need neither rate limiting nor ordering read the files directly, with each micro-batch limited
    by ``files_per_delivery`` or, if that is unset, ``bytes_per_delivery``. Other jobs read sorted segments:
    one per rate-limited batch, or segments of ``segment_messages`` messages to which those limits then apply.
    With ordered input, the rate limit applies to all shards combined. Limits never affect a job's result.
    """

    path: str
    files_per_delivery: int | None = None
    bytes_per_delivery: int | None = None
    segment_messages: int = 250_000

    def open(self, spark: SparkSession, read_opts: ReadOptions) -> Feed:
        sorted_dir = f"{read_opts.progress}/sorted"
        if (
            read_opts.shard_cap
            or read_opts.in_arrival_order
            or storage.exists(spark, sorted_dir)
        ):
            return self._open_sorted(spark, read_opts, sorted_dir)
        messages = read_file_stream(
            spark, self.path, MESSAGE_SCHEMA, **self._limit(self.bytes_per_delivery)
        )
        return Feed(
            repartition_if_needed(messages, "message_id", self._typical_delivery(spark))
        )

    def _limit(self, max_bytes: int | None) -> dict[str, int]:
        if self.files_per_delivery:
            return {"maxFilesPerTrigger": self.files_per_delivery}
        return {"maxBytesPerTrigger": max_bytes} if max_bytes else {}

    def _typical_delivery(self, spark: SparkSession) -> DataFrame:
        reader = spark.read.schema(MESSAGE_SCHEMA)
        backlog = reader.parquet(self.path)
        return (
            reader.parquet(*backlog.inputFiles()[: self.files_per_delivery])
            if self.files_per_delivery
            else backlog
        )

    def _unread(self, spark: SparkSession, progress_dir: str) -> DataFrame:
        """Stream messages, excluding files the job already read directly before a rate limit was first set."""
        messages = read_file_stream(spark, self.path, MESSAGE_SCHEMA)
        source_log = f"{progress_dir}/checkpoint/sources/0"
        if not storage.exists(spark, source_log):
            return messages
        seen_files = materialize_lookup(
            spark.read.schema("path string")
            .json(source_log)
            .select(_strip_uri_scheme("path").alias("file"))
        )
        return messages.withColumn(
            "file", _strip_uri_scheme("_metadata.file_path")
        ).join(seen_files, "file", "left_anti")

    def _open_sorted(
        self, spark: SparkSession, read_opts: ReadOptions, sorted_dir: str
    ) -> Feed:
        segment_store = segments.SegmentStore(spark, sorted_dir, MESSAGE_SCHEMA)
        split_fn = (
            segments.by_offset
            if read_opts.shard_cap and not read_opts.in_arrival_order
            else segments.by_arrival
        )
        segment_size = read_opts.shard_cap or self.segment_messages
        sort_writer = self._unread(spark, read_opts.progress).writeStream.option(
            "checkpointLocation", f"{sorted_dir}/checkpoint"
        )
        if read_opts.shard_cap:
            limits = {"maxFilesPerTrigger": read_opts.caps_per_delivery}
        else:
            limits = self._limit(
                min(
                    self.bytes_per_delivery or _ORDERED_BATCH_BYTES,
                    _ORDERED_BATCH_BYTES,
                )
            )
        messages = read_file_stream(
            spark, segment_store.path, segment_store.schema, **limits
        )
        return Feed(
            messages.repartition(spark.sparkContext.defaultParallelism, "message_id"),
            sort_writer.foreachBatch(
                lambda df, batch_id: segment_store.add(
                    split_fn(df, segment_size), batch_id
                )
            ),
        )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic with ``shards`` partitions. Requires Spark's Kafka connector on the classpath.

    Shards are split into offset ranges across all cores, so neither skew nor shard count limits parallelism.
    The rate limit applies to all shards combined, and Spark divides it in proportion to their backlogs.
    ``settings`` (e.g. for authentication) are passed to the source unchanged and override other options.
    """

    servers: str
    name: str
    shards: int
    group: str | None = None
    settings: Mapping[str, str] = field(default_factory=dict, repr=False)

    def options(self, shard_cap: int | None) -> dict[str, str]:
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
        }
        if shard_cap:
            options["maxOffsetsPerTrigger"] = str(shard_cap * self.shards)
        if self.group:
            options["kafka.group.id"] = self.group
        return {**options, **self.settings}

    def open(self, spark: SparkSession, read_opts: ReadOptions) -> Feed:
        reader = spark.readStream.format("kafka").option(
            "minPartitions", spark.sparkContext.defaultParallelism
        )
        return Feed(
            kafka_records_to_messages(
                reader.options(**self.options(read_opts.shard_cap)).load()
            )
        )


def kafka_records_to_messages(records: DataFrame) -> DataFrame:
    """Convert Kafka source records to ``MESSAGE_SCHEMA``, with arrival times in UTC."""
    return records.select(
        (F.shiftleft("offset", _SHARD_BITS) + F.col("partition")).alias("message_id"),
        F.col("partition").cast("bigint").alias("shard"),
        F.col("offset").alias("shard_offset"),
        stamps.to_utc_ntz(F.col("timestamp")).alias("arrived_at"),
        F.col("value").cast("string").alias("payload"),
    )

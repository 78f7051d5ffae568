"""Repartition a topic's files into numbered segments so a stream can read them in bounded, ordered ranges.

Spark's file source reads whole files, oldest first. Input files of arbitrary size and order are therefore
rewritten once as one file per offset or arrival-time range, which the streaming job then reads.
"""

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topupflow import storage
from topupflow.functions import stamps
from topupflow.operators.ordered import integer_block, running_sums
from topupflow.sinks.tables import AppendTable

_BLOCK_US = 10_000_000


def by_offset(messages: DataFrame, size: int) -> DataFrame:
    """Add a zero-based ``segment`` column, with up to ``size`` messages per shard in each segment, in offset order."""
    numbered_df = running_sums(
        messages,
        ["shard"],
        ["shard_offset"],
        integer_block("shard_offset"),
        {"segment": F.lit(1)},
    )
    return numbered_df.withColumn("segment", F.expr(f"(segment - 1) DIV {size}"))


def by_arrival(messages: DataFrame, size: int) -> DataFrame:
    """Add a zero-based ``segment`` column, with up to ``size`` messages in each segment, in arrival order."""
    time_bucket = F.floor(stamps.epoch_micros(F.col("arrived_at")) / _BLOCK_US)
    numbered_df = running_sums(
        messages, [], ["arrived_at", "message_id"], time_bucket, {"segment": F.lit(1)}
    )
    return numbered_df.withColumn("segment", F.expr(f"(segment - 1) DIV {size}"))


class SegmentStore:
    """A directory of ``<segment>.parquet`` files whose modification times increase with the segment number."""

    def __init__(self, spark: SparkSession, folder: str, message_schema: str):
        self._spark = spark
        self.path = f"{folder}/segments"
        self.schema = f"{message_schema}, segment bigint"
        self._drafts = AppendTable(
            spark, f"{folder}/drafts", f"{self.schema}, file bigint"
        )
        self._done: storage.ManagedPath | None = None

    def add(self, messages: DataFrame, load_id: int) -> None:
        """Append messages that have a zero-based ``segment`` column. Retrying resumes an incomplete load."""
        staging_folder = self._drafts.batch_folder(load_id)
        owned_staging_path = (
            None
            if storage.exists(self._spark, staging_folder)
            else storage.ManagedPath(self._spark, staging_folder)
        )
        last_file_name = storage.get_last_glob_name(
            self._spark, f"{self.path}/*.parquet"
        )
        segment_number = F.col("segment") + (
            int(last_file_name.removesuffix(".parquet")) + 1 if last_file_name else 0
        )
        self._drafts.append(
            messages.withColumns(
                {"segment": segment_number, "file": segment_number}
            ).repartition("file"),
            load_id,
            ["file"],
        )
        files = storage.glob(
            self._spark, f"{self._drafts.finished_attempt(load_id)}/file=*/*.parquet"
        )
        modified_ms = 0
        for segment, file in sorted(
            (int(file.rpartition("/file=")[2].partition("/")[0]), file)
            for file in files
        ):
            modified_ms = max(modified_ms + 1, time.time_ns() // 1_000_000)
            storage.put_in_place(
                self._spark, file, f"{self.path}/{segment:012}.parquet", modified_ms
            )
        # The emptied staging directory marks a load as complete until the next load confirms it will not be retried.
        if self._done:
            self._done.remove()
        self._done = owned_staging_path

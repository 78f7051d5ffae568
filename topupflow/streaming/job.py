"""Base classes and helpers for starting, resuming and stopping streaming jobs.

A job can be stopped or killed at any time. On restart, Spark replays the unfinished micro-batch and the
tables skip batches they have already committed, so no data is lost or duplicated.
"""

import logging
import time
import uuid
from abc import ABC, abstractmethod
from collections.abc import Mapping
from contextlib import ExitStack
from dataclasses import replace
from threading import Event

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from topupflow import storage
from topupflow.session import unless_set
from topupflow.sinks.keyed import DailyKeyedTable, KeyedTable
from topupflow.sources.topic import ReadOptions, Topic
from topupflow.streaming.intake import LIVE, TriggerConfig

log = logging.getLogger(__name__)

# Use RocksDB because per-order state does not fit on the JVM heap.
ROCKSDB_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def stop_gracefully(query: StreamingQuery, timeout_seconds: float = 60) -> None:
    """Wait up to ``timeout_seconds`` for the running micro-batch to finish, then stop the query."""
    deadline = time.monotonic() + timeout_seconds
    last_progress_ts = query.lastProgress and query.lastProgress["timestamp"]
    while (
        query.isActive
        and query.status["isTriggerActive"]
        and time.monotonic() < deadline
    ):
        if query.lastProgress and query.lastProgress["timestamp"] != last_progress_ts:
            break
        time.sleep(0.05)
    query.stop()


def _log_progress(query: StreamingQuery, last_logged_id: int) -> int:
    """Log the latest micro-batch if it is new and non-empty, and return the last logged batch ID."""
    progress = log.isEnabledFor(logging.INFO) and query.lastProgress
    if not progress or progress.batchId <= last_logged_id or not progress.numInputRows:
        return last_logged_id
    log.info(
        "delivery %d: read %d rows in %d ms",
        progress.batchId,
        progress.numInputRows,
        progress.batchDuration,
    )
    return progress.batchId


class StreamJob(ABC):
    """Base class for jobs that consume the topic and maintain tables under ``output``."""

    settings: Mapping[str, str] = {}
    """Spark settings for the job's query, applied unless already set on the session."""
    needs_order = False
    """Whether micro-batches must be in arrival order. Row order within a micro-batch never matters."""

    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        self.output = output

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the results the job has written so far."""

    @abstractmethod
    def _writer(self, messages: DataFrame, progress_dir: str) -> DataStreamWriter:
        """Build the job's stream writer. The caller sets the trigger and checkpoint location."""

    def _intake(self, progress_dir: str, trigger_config: TriggerConfig) -> ReadOptions:
        return ReadOptions(progress_dir, trigger_config.shard_cap, self.needs_order)

    def start(
        self, topic: Topic, progress_dir: str, trigger_config: TriggerConfig = LIVE
    ) -> list[StreamingQuery]:
        """Start from the earliest message, or resume from the checkpoint in ``progress_dir``.

        Returns the started queries: the one that sorts the topic's files, if any, followed by the main query.
        """
        self._pair_with(progress_dir)
        self.prepare()
        messages, sort_writer = topic.open(
            self.spark, self._intake(progress_dir, trigger_config)
        )
        writer = self._writer(messages, progress_dir).option(
            "checkpointLocation", f"{progress_dir}/checkpoint"
        )
        with ExitStack() as on_failure:
            # Each sort batch ends in a partial segment. Sorting at half the trigger rate lets the job catch up.
            sort_config = replace(
                trigger_config, interval_seconds=2 * trigger_config.interval_seconds
            )
            queries = (
                [sort_writer.trigger(**sort_config.trigger).start()]
                if sort_writer
                else []
            )
            for sort_query in queries:
                on_failure.callback(sort_query.stop)
                if trigger_config.drain:
                    sort_query.awaitTermination()
            with unless_set(self.spark, self.settings):
                queries.append(writer.trigger(**trigger_config.trigger).start())
            on_failure.pop_all()
        return queries

    def run(
        self,
        topic: Topic,
        progress_dir: str,
        trigger_config: TriggerConfig = LIVE,
        stop: Event | None = None,
    ) -> None:
        """Start the job and block until the topic is drained, the job fails, or ``stop`` is set."""
        *sort_queries, query = self.start(topic, progress_dir, trigger_config)
        log.info(
            "%s writes to %s and saves its progress in %s",
            type(self).__name__,
            self.output,
            progress_dir,
        )
        last_logged_id, done = -1, False
        try:
            while not done:
                done = query.awaitTermination(1) or (stop and stop.is_set())
                last_logged_id = _log_progress(query, last_logged_id)
                for error in filter(
                    None, (sort_query.exception() for sort_query in sort_queries)
                ):
                    raise error
        finally:
            for started_query in (query, *sort_queries):
                if started_query.isActive:
                    stop_gracefully(started_query)

    def prepare(self) -> None:
        """Seed the job's tables with initial data. Called on every start; the tables apply it only once."""

    def finish(self, topic: Topic, progress_dir: str) -> None:
        """Signal end of input after the topic is drained, flushing all pending results. This is irreversible."""

    def job_id(self) -> str | None:
        """Return the ID linking the job's tables to its progress directory, or None before the first start."""
        return storage.read_metadata_file(self.spark, f"{self.output}/_job_id")

    def _pair_with(self, progress_dir: str) -> None:
        """Link the output to ``progress_dir``, rejecting a mismatch because batch IDs are checkpoint-specific."""
        progress_id_path = f"{progress_dir}/job_id"
        output_id_path = f"{self.output}/_job_id"
        job_id = storage.read_metadata_file(self.spark, progress_id_path)
        output_job_id = self.job_id()
        if output_job_id is None and not storage.exists(
            self.spark, f"{progress_dir}/checkpoint"
        ):
            if job_id is None:
                job_id = uuid.uuid4().hex
                storage.ManagedPath(self.spark, progress_id_path).write_note(job_id)
            storage.ManagedPath(self.spark, output_id_path).write_note(job_id)
        elif job_id != output_job_id:
            raise ValueError(
                f"the tables in {self.output} do not belong to the progress in {progress_dir}"
            )


class MicroBatchJob(StreamJob):
    """Base class for jobs that write multiple tables or need state lookups. State is kept in the job's tables.

    Each micro-batch runs as a regular Spark job, so messages are read and parsed once for all tables.
    """

    @abstractmethod
    def process(self, messages: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the tables. Must be idempotent, since a batch may be replayed."""

    def _writer(self, messages: DataFrame, progress_dir: str) -> DataStreamWriter:
        return messages.writeStream.foreachBatch(self.process)


class AggregationJob(StreamJob):
    """A streaming aggregation backed by Spark's state store that merges updated rows into ``table``.

    There is no watermark, so a message updates its key no matter how late it arrives.
    """

    table: KeyedTable | DailyKeyedTable

    @abstractmethod
    def aggregate(self, messages: DataFrame) -> DataFrame:
        """Aggregate the message stream."""

    def changes(self, updates: DataFrame) -> DataFrame:
        """Convert the rows updated by a batch into the changes to merge into the table."""
        return updates

    def read(self) -> DataFrame:
        return self.table.read()

    def _store(self, updates: DataFrame, batch_id: int) -> None:
        if batch_id < self.table.next_batch():
            # The table already committed this replayed batch, but it must be evaluated to update the state store.
            updates.write.format("noop").mode("append").save()
        else:
            self.table.merge(self.changes(updates), batch_id)

    def _writer(self, messages: DataFrame, progress_dir: str) -> DataStreamWriter:
        return (
            self.aggregate(messages)
            .writeStream.outputMode("update")
            .foreachBatch(self._store)
        )

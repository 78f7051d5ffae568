"""Stateful jobs that emit each row once its deadline passes and never update it afterwards.

Pending data is held in Spark's state store, and deadlines are checked against the watermark on arrival time.
"""

from abc import abstractmethod
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from topupflow import storage
from topupflow.functions import stamps
from topupflow.functions.money import to_cents, money_sum
from topupflow.operators.records import (
    parse_records,
    requests_and_notifications,
    topic_notifications,
)
from topupflow.operators.reuse import cached
from topupflow.shipping import ship_package
from topupflow.sinks.tables import AppendTable
from topupflow.sources.topic import Topic, read_file_stream
from topupflow.streaming.intake import CATCH_UP
from topupflow.streaming.job import StreamJob

_MINUTE_US = stamps.MINUTE_MS * 1000
# Later than any deadline in the year 9999.
_MAX_TIMESTAMP_US = 254 * 10**15


class DeadlineJob(StreamJob):
    """Base class for jobs whose watermark tracks the latest arrival time. Batches must be in arrival order.

    If shards or files can lag behind each other, ``grace_seconds`` delays the watermark to allow for it.
    Messages that lag further are not dropped, but are treated as having missed their deadline.
    """

    needs_order = True

    def __init__(self, spark: SparkSession, output: str, grace_seconds: int = 0):
        super().__init__(spark, output)
        self.grace_seconds = grace_seconds

    @abstractmethod
    def _events(self, messages: DataFrame) -> DataFrame:
        """Return the relevant messages with ``arrived_us`` and their state grouping keys."""

    @abstractmethod
    def _when_due(self, events: DataFrame) -> DataFrame:
        """Return the finalized rows to emit. End of input is signaled by a sentinel event with null keys."""

    @abstractmethod
    def _store(self, results: DataFrame, batch_id: int) -> None:
        """Append a batch's results to the output tables."""

    def _writer(self, messages: DataFrame, progress_dir: str) -> DataStreamWriter:
        ship_package(self.spark)
        end_marker = read_file_stream(
            self.spark, f"{progress_dir}/end.csv", "arrived_us bigint", "csv"
        )
        events = self._events(messages).unionByName(
            end_marker, allowMissingColumns=True
        )
        timestamped = events.withColumn("clock", F.timestamp_micros("arrived_us"))
        timestamped = timestamped.withWatermark(
            "clock", f"{self.grace_seconds} seconds"
        )
        # Spark drops rows older than the watermark. Null out the event time after Spark has tracked it to keep them.
        null_time = (
            F.lit(None)
            .cast("timestamp")
            .alias("clock", metadata=timestamped.schema["clock"].metadata)
        )
        return self._when_due(
            timestamped.select(*events.columns, null_time)
        ).writeStream.foreachBatch(self._publish)

    def _publish(self, results: DataFrame, batch_id: int) -> None:
        with cached(results):
            # Force evaluation to update the state store, even if the tables already committed this replayed batch.
            results.write.format("noop").mode("append").save()
            self._store(results, batch_id)

    def finish(self, topic: Topic, progress_dir: str) -> None:
        if not storage.exists(self.spark, f"{progress_dir}/end.csv"):
            storage.ManagedPath(self.spark, f"{progress_dir}/end.csv").write_note(
                str(_MAX_TIMESTAMP_US)
            )
        self.run(topic, progress_dir, CATCH_UP)


class _Message(NamedTuple):
    """A request, or a notification replicated to match the requests in one arrival-time window (``span``)."""

    arrived_us: int
    message_id: int
    request_id: str
    span: int
    status: str | None


_MESSAGE_SCHEMA = "arrived_us bigint, message_id bigint, request_id string, span bigint, status string"


def _match_requests(
    key: tuple, arrivals: Iterable[pd.DataFrame], state: GroupState, wait_us: int
) -> Iterator[pd.DataFrame]:
    """Emit the requests in one bucket whose outcome is final, and keep pending messages in state."""
    messages = [
        _Message(*row)
        for pdf in arrivals
        for row in zip(*(pdf[name].tolist() for name in _Message._fields))
    ]
    if key == (None,):
        return
    messages += map(_Message._make, state.get[0] if state.exists else ())
    watermark_us = state.getCurrentWatermarkMs() * 1000
    responses = defaultdict(list)
    for response in sorted(message for message in messages if message.status):
        responses[response.request_id, response.span].append(response)
    resolved, pending = [], {}
    for message in messages:
        deadline_us = message.arrived_us + wait_us
        outcome = None
        if not message.status:
            candidates = responses[message.request_id, message.span]
            outcome = ("timed_out", None)
            first_index = bisect_left(candidates, (message.arrived_us - wait_us,))
            if (
                first_index < len(candidates)
                and (response := candidates[first_index]).arrived_us <= deadline_us
            ):
                deadline_us = response.arrived_us
                outcome = (response.status, response.message_id)
        if deadline_us >= watermark_us:
            pending[tuple(message)] = deadline_us
        elif outcome:
            resolved.append((message.message_id, message.request_id, *outcome))
    if pending:
        state.update((list(pending),))
        state.setTimeoutTimestamp(max(min(pending.values()) // 1000, 1))
    else:
        state.remove()
    if resolved:
        yield pd.DataFrame(
            resolved,
            columns=["message_id", "request_id", "status", "answer_id"],
            dtype=object,
        )


class RequestResponseMatchJob(DeadlineJob):
    """Appends each request once it is resolved: either matched to a notification in time, or timed out.

    Messages are hash-partitioned into ``buckets`` by request ID and time window. This spreads a repeatedly
    redelivered ID across tasks and avoids joining each request to all of its responses. Do not change
    ``buckets`` for an existing progress directory.
    """

    _SCHEMA = "message_id bigint, request_id string, status string, answer_id bigint"

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        wait_minutes: int = 5,
        grace_seconds: int = 0,
        buckets: int = 512,
    ):
        super().__init__(spark, output, grace_seconds)
        self.wait_us = wait_minutes * _MINUTE_US
        self.buckets = buckets
        self.decided = AppendTable(spark, f"{output}/decided", self._SCHEMA)

    def _events(self, messages: DataFrame) -> DataFrame:
        arrived_us = F.col("arrived_us")
        margin = F.when(F.col("is_answer"), self.wait_us).otherwise(0)
        spans = F.sequence(
            *(
                F.floor(ts / (2 * self.wait_us))
                for ts in (arrived_us - margin, arrived_us + margin)
            )
        )
        return (
            requests_and_notifications(parse_records(messages, "payload"))
            .withColumn("arrived_us", stamps.epoch_micros(F.col("arrived_at")))
            .withColumn(
                "status",
                F.when(
                    F.col("is_answer"),
                    F.when(F.col("success"), "succeeded").otherwise("failed"),
                ),
            )
            .withColumn("span", F.explode(spans))
            .select(
                *_Message._fields,
                F.pmod(F.xxhash64("request_id", "span"), F.lit(self.buckets)).alias(
                    "bucket"
                ),
            )
        )

    def _when_due(self, events: DataFrame) -> DataFrame:
        match_fn = partial(_match_requests, wait_us=self.wait_us)
        state_schema = f"waiting array<struct<{_MESSAGE_SCHEMA}>>"
        by_bucket = events.groupBy("bucket")
        return by_bucket.applyInPandasWithState(
            match_fn,
            self._SCHEMA,
            state_schema,
            "append",
            GroupStateTimeout.EventTimeTimeout,
        )

    def _store(self, results: DataFrame, batch_id: int) -> None:
        self.decided.append(results, batch_id)

    def read(self) -> DataFrame:
        return self.decided.read()


def _finalize_hour(
    key: tuple, arrivals: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Emit the late messages for one slice of an hour, and its on-time totals once the hour has closed."""
    hour, closes_ms, _ = key
    is_closed = hour is None or closes_ms <= state.getCurrentWatermarkMs()
    orders, cents = state.get if state.exists else (0, 0.0)
    for pdf in arrivals:
        if hour is not None:
            is_late = (pdf["arrived_us"] >= closes_ms * 1000) | is_closed
            orders = orders + int((~is_late).sum())
            cents = cents + float(pdf["cents"][~is_late].sum())
            if is_late.any():
                late_messages = pdf.loc[
                    is_late, ["hour", "message_id", "request_id", "arrived_us", "cents"]
                ]
                yield late_messages.assign(orders=1, closed=is_closed)
    if not is_closed:
        state.update((orders, cents))
        state.setTimeoutTimestamp(int(closes_ms) - 1)
    elif state.exists:
        state.remove()
        totals = {"hour": hour, "cents": cents, "orders": orders, "closed": True}
        yield pd.DataFrame(
            [{"message_id": 0, "request_id": None, "arrived_us": 0, **totals}]
        )


class HourlyFinalizationJob(DeadlineJob):
    """Emits each hour's totals once, ``delay_minutes`` after it ends, and records late messages separately.

    Each hour is salted into ``slices`` partial aggregates, which the shared watermark closes in the same batch.
    """

    _MESSAGE = "hour string, message_id bigint, request_id string"
    _DUE = f"{_MESSAGE}, arrived_us bigint, orders bigint, cents double, closed boolean"

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        delay_minutes: int = 10,
        grace_seconds: int = 0,
        slices: int | None = None,
    ):
        super().__init__(spark, output, grace_seconds)
        self.open_ms = (60 + delay_minutes) * stamps.MINUTE_MS
        self.slices = slices or spark.sparkContext.defaultParallelism
        self.closed = AppendTable(
            spark, f"{output}/closed_hours", "hour string, orders bigint, amount double"
        )
        self.late = AppendTable(
            spark,
            f"{output}/late_messages",
            f"{self._MESSAGE}, arrived_at timestamp_ntz, amount double, closed boolean",
        )

    def _events(self, messages: DataFrame) -> DataFrame:
        return topic_notifications(messages).select(
            "hour",
            (stamps.hour_number() * stamps.HOUR_MS + self.open_ms).alias("closes_ms"),
            F.pmod(F.xxhash64("message_id"), F.lit(self.slices)).alias("slice"),
            "message_id",
            "request_id",
            stamps.epoch_micros(F.col("arrived_at")).alias("arrived_us"),
            to_cents(F.col("amount")).alias("cents"),
        )

    def _when_due(self, events: DataFrame) -> DataFrame:
        return events.groupBy("hour", "closes_ms", "slice").applyInPandasWithState(
            _finalize_hour,
            self._DUE,
            "orders bigint, cents double",
            "append",
            GroupStateTimeout.EventTimeTimeout,
        )

    def _store(self, results: DataFrame, batch_id: int) -> None:
        is_late_message = F.col("request_id").isNotNull()
        derived_cols = {
            "arrived_at": stamps.from_micros(F.col("arrived_us")),
            "amount": F.col("cents") / 100,
        }
        self.late.append(
            results.where(is_late_message).withColumns(derived_cols), batch_id
        )
        agg_exprs = [
            F.sum("orders").alias("orders"),
            (F.sum("cents") / 100).alias("amount"),
        ]
        self.closed.append(
            results.where(~is_late_message).groupBy("hour").agg(*agg_exprs), batch_id
        )

    def read(self) -> DataFrame:
        """Return the finalized totals and late-arrival totals for each closed hour.

        An hour that closed before its first message arrived has no finalized totals, so they are reported as zero.
        """
        late_by_hour = self.late.read().groupBy("hour")
        agg_exprs = [
            F.count("*").alias("late_orders"),
            money_sum("amount").alias("late_amount"),
        ]
        hourly = self.closed.read().join(
            late_by_hour.agg(*agg_exprs, F.bool_or("closed").alias("closed")),
            "hour",
            "full",
        )
        return hourly.where("orders IS NOT NULL OR closed").drop("closed").fillna(0)

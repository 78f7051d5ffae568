"""Consolidate the archive, topic and logs into one deduplicated table, filling gaps in any single source."""

import logging
import math
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topupflow.functions import checks, stamps
from topupflow.operators.records import FIELD_COLUMNS, RECORD_SCHEMA, parse_records
from topupflow.operators.reuse import create_local_dataframe, materialize
from topupflow.sinks.journal import Journal
from topupflow.sinks.keyed import DaySnapshotTable
from topupflow.sinks.tables import AppendTable, validate_run_id

log = logging.getLogger(__name__)

SOURCES = ("archive", "topic", "log")
ROWS_PER_TASK = 400_000

_COPY_COUNT_COLUMNS = [f"{source}_copies" for source in SOURCES]
# Rows sampled per full task to detect hot keys. A key at the threshold fills about a quarter of a task.
_SAMPLES_PER_TASK = 100
_HOT_KEY_SAMPLE_THRESHOLD = 25


class _Load(NamedTuple):
    sightings: DataFrame
    malformed: DataFrame | None


def _record_hash() -> Column:
    return F.xxhash64(*FIELD_COLUMNS)


def _count_rows_per_day(df: DataFrame) -> Counter:
    return Counter(dict(df.groupBy("day").count().collect()))


def _profile_days_and_hot_keys(df: DataFrame) -> tuple[Counter, list[int]]:
    """Return exact row counts per day and the hashes of hot keys found by sampling, in a single scan."""
    sampled_hash = F.when(
        F.rand(seed=0) < _SAMPLES_PER_TASK / ROWS_PER_TASK, _record_hash()
    )
    sample_counts = (
        df.select("day", sampled_hash.alias("drawn")).groupBy("day", "drawn").count()
    )
    groups = (
        sample_counts.groupBy(
            "day", F.when(F.col("count") >= _HOT_KEY_SAMPLE_THRESHOLD, F.col("drawn"))
        )
        .sum("count")
        .collect()
    )
    rows_per_day = Counter()
    for day, _, row_count in groups:
        rows_per_day[day] += row_count
    return rows_per_day, [key_hash for _, key_hash, _ in groups if key_hash is not None]


def _deduplicate_records(df: DataFrame, *extra_keys: str) -> DataFrame:
    """Merge duplicates, keeping the earliest ``first_seen`` and summing the copy counts.

    The hash is redundant as a grouping key, but lets a sort distinguish records without string comparisons.
    """
    grouped = df.groupBy(
        _record_hash().alias("hash"), *FIELD_COLUMNS, "day", *extra_keys
    )
    totals = grouped.agg(
        F.min("first_seen").alias("first_seen"),
        *(F.sum(name).alias(name) for name in _COPY_COUNT_COLUMNS),
    )
    return totals.drop("hash", *extra_keys)


def _preaggregate_hot_keys(df: DataFrame, hot_key_hashes: list[int]) -> DataFrame:
    """Pre-aggregate hot keys map-side to avoid skew. All other rows pass through unchanged."""
    if not hot_key_hashes:
        return df
    is_hot_key = _record_hash().isin(hot_key_hashes)
    return df.filter(~is_hot_key).unionByName(
        _deduplicate_records(df.filter(is_hot_key))
    )


def _repartition_by_day_size(
    df: DataFrame, rows_per_day: Counter, share: int
) -> DataFrame:
    """Repartition to about ``share`` rows per partition by hashing each day into a contiguous range sized by its row count."""
    days = sorted(rows_per_day)
    offsets = accumulate((rows_per_day[day] for day in days), initial=0)
    day_ranges = [
        (day, offset, rows_per_day[day]) for day, offset in zip(days, offsets)
    ]
    joined_df = df.join(
        F.broadcast(
            create_local_dataframe(
                df.sparkSession, day_ranges, "day string, first long, slots long"
            )
        ),
        "day",
    )
    partition_id = F.floor(
        (F.col("first") + F.pmod(_record_hash(), F.col("slots"))) / share
    ).cast("int")
    num_partitions = max(math.ceil(rows_per_day.total() / share), 1)
    return joined_df.select(*df.columns, partition_id.alias("task")).repartitionById(
        num_partitions, "task"
    )


class ConsolidatedArchive:
    """Stores deduplicated ``records`` by order day with per-source copy counts, and malformed input in ``quarantine``.

    Records are duplicates if all six fields match. Loads can be merged in any order, and a load whose
    name was already merged for its source is skipped. Only the affected day partitions are rewritten.
    """

    def __init__(self, spark: SparkSession, output: str):
        counts_schema = ", ".join(f"{name} bigint" for name in _COPY_COUNT_COLUMNS)
        schema = (
            f"{RECORD_SCHEMA}, day string, first_seen timestamp_ntz, {counts_schema}"
        )
        self.records = DaySnapshotTable(
            spark, f"{output}/records", schema, folder_per_day=True
        )
        quarantine_schema = (
            "source string, row_id bigint, first_seen timestamp_ntz, text string"
        )
        self.quarantine = AppendTable(
            spark, f"{output}/quarantine", quarantine_schema, "string"
        )
        self._loads = Journal(spark, f"{output}/loads")
        self._waiting: dict[str, _Load] | None = None

    @contextmanager
    def one_batch(self) -> Iterator[None]:
        """Buffer loads and merge them as one batch on exit, so shared day partitions are read and rewritten once."""
        if self._waiting is not None:
            yield
            return
        self._waiting = {}
        try:
            yield
            self._apply(self._waiting)
        finally:
            self._waiting = None

    def merge_archive(self, history: DataFrame, load: str = "all") -> None:
        self._merge(
            history.withColumnRenamed("logged_at", "first_seen"), "archive", load
        )

    def merge_topic(self, messages: DataFrame, load: str = "all") -> None:
        self._merge_texts(
            messages.select("message_id", "arrived_at", "payload"), "topic", load
        )

    def merge_logs(self, lines: DataFrame, load: str = "all") -> None:
        self._merge_texts(lines.select("line_id", "landed_at", "line"), "log", load)

    def _merge_texts(self, raw_df: DataFrame, source: str, load: str) -> None:
        validate_run_id(load)
        parsed_df = parse_records(raw_df.toDF("row_id", "first_seen", "text"), "text")
        materialized_df = materialize(
            parsed_df.withColumn("text", F.when(F.col("malformed"), F.col("text")))
        )
        malformed_df = materialized_df.filter("malformed").withColumn(
            "source", F.lit(source)
        )
        self._merge(materialized_df.filter("NOT malformed"), source, load, malformed_df)

    def _merge(
        self,
        records: DataFrame,
        source: str,
        load: str,
        malformed_df: DataFrame | None = None,
    ) -> None:
        day = F.when(checks.has_start(), stamps.period_key(stamps.DAY)).otherwise(
            "unknown"
        )
        copy_counts = {
            column: F.lit(int(name == source)).cast("bigint")
            for name, column in zip(SOURCES, _COPY_COUNT_COLUMNS)
        }
        incoming_df = records.withColumns({"day": day, **copy_counts}).select(
            *self.records.columns
        )
        with self.one_batch():
            self._waiting.setdefault(
                f"{source}-{load}", _Load(incoming_df, malformed_df)
            )

    def _apply(self, loads: dict[str, _Load]) -> None:
        """Merge new loads as one batch and quarantine malformed rows.

        Loads are journaled first, as a name or list of names per batch, and count as merged once the batch is committed.
        """
        batch = self.records.next_batch()
        committed_loads = (self._loads.last() or {"loads": []})["loads"][:batch]
        merged_names = {
            name
            for names in committed_loads
            for name in ([names] if isinstance(names, str) else names)
        }
        for name in sorted(merged_names & loads.keys()):
            log.info("load %s is merged already", name)
        if new_names := [name for name in loads if name not in merged_names]:
            self._loads.append(loads=[*committed_loads, new_names])
            self._unite(
                reduce(DataFrame.union, (loads[name].sightings for name in new_names)),
                batch,
            )
        for name, load in loads.items():
            if load.malformed is not None:
                self.quarantine.append(load.malformed.hint("rebalance"), name)

    def _unite(self, incoming_df: DataFrame, batch: int) -> None:
        """Deduplicate incoming and stored records together and overwrite the affected day partitions.

        Nearly all records are distinct, so map-side aggregation would hold a whole input split in memory.
        Repartitioning first limits each task to aggregating and writing about ``ROWS_PER_TASK`` rows.
        """
        rows_per_day, hot_key_hashes = _profile_days_and_hot_keys(incoming_df)
        stored_df = self.records.read(rows_per_day.keys())
        rows_per_day += _count_rows_per_day(stored_df)
        rows_per_partition = min(
            rows_per_day.total()
            // incoming_df.sparkSession.sparkContext.defaultParallelism
            + 1,
            ROWS_PER_TASK,
        )
        repartitioned_df = _repartition_by_day_size(
            stored_df.union(_preaggregate_hot_keys(incoming_df, hot_key_hashes)),
            rows_per_day,
            rows_per_partition,
        )
        self.records.replace_days(
            _deduplicate_records(repartitioned_df, "task"), rows_per_day.keys(), batch
        )

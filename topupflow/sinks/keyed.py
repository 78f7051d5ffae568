"""Tables versioned by batch ID that emulate ``MERGE`` on plain Parquet.

Batches that were already applied are skipped, and recent versions remain readable. A replayed
batch therefore sees the same state as its first attempt and never applies a change twice.
"""

from collections.abc import Callable, Collection, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topupflow import storage
from topupflow.functions import stamps
from topupflow.operators.totals import merge_totals
from topupflow.sinks.journal import Journal
from topupflow.sinks.tables import AppendTable

CombineFn = Callable[[DataFrame], DataFrame]
"""Reduces existing rows and changes, each tagged with its ``batch``, to one row per key."""

# Number of recent table versions to retain for replays and in-flight readers.
RETAINED_SNAPSHOTS = 30


def summed(keys: Sequence[str]) -> CombineFn:
    """Return a combine function that treats changes as increments and sums the value columns per key."""
    return lambda df: merge_totals(
        df, keys, [name for name in df.columns if name not in (*keys, "batch")]
    )


def latest(keys: Sequence[str]) -> CombineFn:
    """Return a combine function that keeps the row with the highest batch ID for each key."""

    def combine(df: DataFrame) -> DataFrame:
        values = F.struct(*(name for name in df.columns if name not in keys))
        return (
            df.groupBy(*keys)
            .agg(F.max_by(values, "batch").alias("_values"))
            .select(*keys, "_values.*")
        )

    return combine


def collect_distinct_periods(df: DataFrame, period: Column | str = "day") -> set[str]:
    """Collect the distinct non-null days or minutes. The result size is bounded by the time range."""
    return {value for (value,) in df.select(period).dropna().distinct().collect()}


def is_in_periods(expression: str, periods: Iterable[str]) -> Column:
    """Build an ``IN`` predicate for days or minutes, avoiding the JVM call per value that ``isin`` makes."""
    return F.expr(
        f"{expression} IN ({', '.join(map(repr, sorted(periods))) or 'NULL'})"
    )


class _VersionStore(AppendTable):
    """An append table whose batches can expire. Only batches written by this process are ever deleted."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        super().__init__(spark, path, schema)
        self.written: dict[int, storage.ManagedPath] = {}

    def claim(self, batch: int) -> None:
        if not storage.exists(self.spark, self.batch_folder(batch)):
            self.written[batch] = storage.ManagedPath(
                self.spark, self.batch_folder(batch)
            )

    def append(
        self, df: DataFrame, label: int, partition_by: Sequence[str] = ()
    ) -> None:
        self.claim(label)
        super().append(df, label, partition_by)

    def discard(self, before: int, spared: Collection[int] = ()) -> None:
        for batch in [
            batch for batch in self.written if batch < before and batch not in spared
        ]:
            self.written.pop(batch).remove()


class _VersionedTable:
    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._snapshots = _VersionStore(spark, f"{path}/snapshots", schema)
        self.columns = self._snapshots.columns

    def next_batch(self, before: int | None = None) -> int:
        """Return the highest applied batch ID plus one."""
        return max(self._snapshots.batches(before), default=-1) + 1


class SnapshotTable(_VersionedTable):
    """A table whose current state is the latest full snapshot under ``snapshots``."""

    def read(self, before: int | None = None) -> DataFrame:
        """Read the latest snapshot, or the last one preceding batch ``before``."""
        return self._snapshots.read_last(before)

    def replace(self, df: DataFrame, batch: int) -> None:
        """Overwrite the table with ``df``, unless the batch was already applied."""
        committed_batches = self._snapshots.batches()
        if batch > max(committed_batches, default=-1):
            self._snapshots.append(df, batch)
            self._snapshots.discard(
                before=[*committed_batches, batch][-RETAINED_SNAPSHOTS:][0]
            )


class KeyedTable(SnapshotTable):
    """A table rewritten by every batch, for keys such as provinces whose cardinality stays low as data grows.

    Rows for which ``keep`` is false are treated as deleted.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        combine: CombineFn,
        keep: Column | None = None,
    ):
        super().__init__(spark, path, schema)
        self._combine = combine
        self._keep = F.lit(True) if keep is None else keep

    def merge(self, df: DataFrame, batch: int) -> None:
        """Merge a batch of changes (one row per key), unless the batch was already applied."""
        if previous_batches := self._snapshots.batches(before=batch)[-1:]:
            changes_df = df.select(*self.columns, F.lit(batch).alias("batch"))
            df = self._combine(
                self._snapshots.read_labelled(previous_batches).unionByName(changes_df)
            )
        self.replace(df.filter(self._keep), batch)


class DaySnapshotTable(_VersionedTable):
    """A table with a ``day`` column, where each snapshot contains only the days listed in its manifest.

    Set ``folder_per_day`` to partition large tables by day; leave it off for small tables to write fewer files.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, folder_per_day: bool = False
    ):
        super().__init__(spark, path, schema)
        self._partition_by = ["day"] * folder_per_day
        self._listed: dict[int, list[str]] = {}

    def _listing(self, batch: int) -> Journal:
        return Journal(
            self._snapshots.spark, f"{self._snapshots.batch_folder(batch)}/_days"
        )

    def newest(self, before: int | None = None) -> dict[str, int]:
        """Map each day to the batch ID of the latest snapshot that lists it."""
        cached_days = self._listed
        self._listed = {
            batch: (
                cached_days[batch]
                if batch in cached_days
                else self._listing(batch).last()["days"]
            )
            for batch in self._snapshots.batches()
        }
        return {
            day: batch
            for batch, days in self._listed.items()
            if before is None or batch < before
            for day in days
        }

    def _day_folder(self, day: str, batch: int) -> str:
        return f"{self._snapshots.finished_attempt(batch)}/day={day}"

    def read_labelled(
        self, days: Collection[str] | None = None, before: int | None = None
    ) -> DataFrame:
        """Read ``days`` (default: all), optionally prior to batch ``before``, with the snapshot ID in ``batch``."""
        batch_by_day = {
            day: batch
            for day, batch in self.newest(before).items()
            if days is None or day in days
        }
        if self._partition_by:
            folders = (
                self._day_folder(*day_and_batch)
                for day_and_batch in batch_by_day.items()
            )
            return self._snapshots.read_folders(
                [
                    path
                    for path in folders
                    if storage.exists(self._snapshots.spark, path)
                ]
            )
        is_current = is_in_periods(
            "concat(day, '/', batch)",
            (f"{day}/{batch}" for day, batch in batch_by_day.items()),
        )
        return self._snapshots.read_labelled(set(batch_by_day.values())).filter(
            is_in_periods("day", batch_by_day) & is_current
        )

    def read(
        self, days: Collection[str] | None = None, before: int | None = None
    ) -> DataFrame:
        return self.read_labelled(days, before).select(*self.columns)

    def replace_days(self, df: DataFrame, days: Collection[str], batch: int) -> None:
        """Overwrite ``days`` with ``df``, unless the batch was already applied."""
        committed_batches = self._snapshots.batches()
        if batch > max(committed_batches, default=-1):
            self._snapshots.claim(batch)
            self._listing(batch).append(days=sorted(days))
            self._snapshots.append(df, batch, self._partition_by)
            self._listed[batch] = sorted(days)
            if len(committed_batches) >= RETAINED_SNAPSHOTS:
                oldest_retained = [*committed_batches, batch][-RETAINED_SNAPSHOTS]
                self._snapshots.discard(
                    before=oldest_retained,
                    spared=set(self.newest(oldest_retained + 1).values()),
                )

    def discard_replaced_days(self) -> list[str]:
        """Delete superseded day partitions written by this process and return the paths of those it does not own."""
        latest_batch_by_day = self.newest()
        unowned_folders = []
        for batch, days in self._listed.items():
            for folder in (
                self._day_folder(day, batch)
                for day in days
                if latest_batch_by_day[day] != batch
            ):
                if batch in self._snapshots.written:
                    self._snapshots.written[batch].remove(*folder.split("/")[-2:])
                elif storage.exists(self._snapshots.spark, folder):
                    unowned_folders.append(folder)
        return unowned_folders


class TimeKeyedTable(DaySnapshotTable):
    """A table for time-based keys, such as hours, that never expire. A batch reads and rewrites only affected days.

    ``day`` is an expression that derives a row's day from its key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        combine: CombineFn,
        day: Column,
    ):
        super().__init__(spark, path, f"{schema}, day string")
        self.columns = self.columns[:-1]
        self._combine = combine
        self.day = day

    def merge(
        self, df: DataFrame, batch: int, days: Collection[str] | None = None
    ) -> None:
        """Merge a batch of changes (one row per key). Pass the affected ``days`` to avoid scanning ``df`` twice."""
        days = collect_distinct_periods(df, self.day) if days is None else days
        if self.newest(batch).keys() & days:
            changes_df = df.select(*self.columns, F.lit(batch).alias("batch"))
            df = self._combine(
                self.read_labelled(days, batch).drop("day").unionByName(changes_df)
            )
        self.replace_days(df.withColumn("day", self.day), days, batch)


class DailyKeyedTable:
    """A merge-on-read table for days too large to rewrite, e.g. one row per order. Each key belongs to one ``day``.

    A batch writes only its changes. Every ``compact_every`` batches, these are compacted into new snapshots
    of the affected days, so the cost of a batch does not grow with the table's history. Day partitions are
    sorted by ``minute`` if that column exists, so lookups can skip the rest of the day.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        combine: CombineFn,
        compact_every: int = 100,
    ):
        self._days = DaySnapshotTable(spark, path, schema, folder_per_day=True)
        self._changes = _VersionStore(spark, f"{path}/changes", schema)
        self.columns = self._changes.columns
        self._period = "minute" if "minute" in self.columns else "day"
        self._combine = combine
        self._compact_every = compact_every

    def next_batch(self) -> int:
        """Return the highest applied batch ID plus one."""
        return max(self._changes.batches(), default=-1) + 1

    def read(self) -> DataFrame:
        df = self._stored()
        needs_merge = len(self._uncompacted()) + bool(self._days.next_batch()) > 1
        return (self._combine(df) if needs_merge else df).select(*self.columns)

    def look_up(self, keys: DataFrame, before: int) -> DataFrame:
        """Return the rows for ``keys`` as they were prior to batch ``before``, reading only their days and minutes."""
        periods = collect_distinct_periods(keys, self._period)
        candidates_df = self._stored(
            {period[: stamps.DAY] for period in periods}, before
        ).filter(is_in_periods(self._period, periods))
        return self._combine(
            candidates_df.join(keys, keys.columns, "left_semi")
        ).select(*self.columns)

    def merge(self, df: DataFrame, batch: int) -> None:
        """Merge a batch of changes (one row per key), unless the batch was already applied."""
        if batch >= self.next_batch():
            self._changes.append(df, batch)
            if len(self._uncompacted()) >= self._compact_every:
                self._compact(batch)

    def _uncompacted(self, before: int | None = None) -> list[int]:
        first_uncompacted = self._days.next_batch(before)
        return [
            batch
            for batch in self._changes.batches(before)
            if batch >= first_uncompacted
        ]

    def _stored(
        self, days: Collection[str] | None = None, before: int | None = None
    ) -> DataFrame:
        return self._days.read_labelled(days, before).unionByName(
            self._changes.read_labelled(self._uncompacted(before))
        )

    def _compact(self, batch: int) -> None:
        days = collect_distinct_periods(self._changes.read(self._uncompacted()))
        compacted_df = (
            self._combine(self._stored(days))
            .hint("rebalance", "day")
            .sortWithinPartitions("day", self._period)
        )
        self._days.replace_days(compacted_df, days, batch)
        # Replaying a recent batch requires the last snapshot before it and all subsequent changes.
        self._changes.discard(
            before=self._days.next_batch(before=batch - RETAINED_SNAPSHOTS + 2) - 1
        )

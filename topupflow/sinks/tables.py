"""Plain Parquet tables with idempotent writes, so batches and runs can be retried safely."""

import logging
import re
import time
import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from topupflow import storage
from topupflow.operators.reuse import create_local_dataframe

log = logging.getLogger(__name__)


def new_run_id() -> str:
    """Generate a unique job run ID that sorts by start time."""
    return f"{time.strftime('%Y%m%dT%H%M%S', time.gmtime())}-{uuid.uuid4().hex[:8]}"


def _today() -> str:
    return time.strftime("%Y%m%d", time.gmtime())


def validate_run_id(run_id: str) -> None:
    """Raise ``ValueError`` if the run ID cannot be used in a directory name."""
    if not re.fullmatch(r"[A-Za-z0-9_.-]+", run_id):
        raise ValueError(
            f"a run id holds only letters, digits, '_', '.' and '-', not {run_id!r}"
        )


class DayPartitionedTable:
    """A table partitioned by ``day``."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path
        self._schema = StructType.fromDDL(schema)

    def replace_days(self, df: DataFrame) -> None:
        """Overwrite the day partitions present in ``df``, leaving all other partitions untouched.

        Rebalancing writes a small partition as one file and splits a large one across as many tasks as needed.
        """
        writer = (
            df.select(*self._schema.names)
            .hint("rebalance", "day")
            .write.partitionBy("day")
        )
        writer.option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(
            self.path
        )
        log.info("replaced days of %s", self.path)

    def read(self) -> DataFrame:
        return (
            self.spark.read.schema(self._schema)
            .parquet(self.path)
            .select(*self._schema.names)
        )


def _parse_batch_label(path: str) -> str:
    return path.rpartition("/batch=")[2].partition("/")[0]


class AppendTable:
    """An append-only table with one ``batch=<label>`` partition per micro-batch or run.

    Each attempt writes to a new ``attempt=`` directory and is committed once Spark writes its ``_SUCCESS``
    marker. Failed writes are never read, duplicate writes are skipped, and nothing is overwritten.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, label_type: str = "bigint"
    ):
        self.spark = spark
        self.path = path
        self._schema = StructType.fromDDL(f"{schema}, batch {label_type}")
        self.columns = self._schema.names[:-1]
        self._finished: dict[str, str] = {}

    def batch_folder(self, label: object) -> str:
        return f"{self.path}/batch={label}"

    def _new_folder(self, label: object) -> str:
        return self.batch_folder(label)

    def finished_attempt(self, label: object) -> str | None:
        """Return the directory of the committed attempt for ``label``, or None if there is none."""
        return self._finished.get(str(label)) or self._find_finished(label).get(
            str(label)
        )

    def _find_finished(self, label_pattern: object) -> dict[str, str]:
        success_markers = storage.glob(
            self.spark, f"{self.batch_folder(label_pattern)}/attempt=*/_SUCCESS"
        )
        return {
            _parse_batch_label(marker): marker.removesuffix("/_SUCCESS")
            for marker in success_markers
        }

    def labels(self) -> list[str]:
        """Return the committed labels. Committed batches are immutable, so later calls inspect only new directories."""
        if self._finished:
            listed_labels = map(
                _parse_batch_label, storage.glob(self.spark, self.batch_folder("*"))
            )
            self._finished = {
                label: folder
                for label in listed_labels
                if (folder := self.finished_attempt(label))
            }
        else:
            self._finished = self._find_finished("*")
        return list(self._finished)

    def batches(self, before: int | None = None) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        return sorted(
            batch
            for batch in map(int, self.labels())
            if before is None or batch < before
        )

    def append(
        self, df: DataFrame, label: object, partition_by: Sequence[str] = ()
    ) -> None:
        """Write ``df`` under ``label``, unless that label is already committed."""
        if self.finished_attempt(label):
            log.info("%s is stored already", self.batch_folder(label))
            return
        writer = df.select(*self.columns).write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.partitionBy(*partition_by).parquet(
            f"{self._new_folder(label)}/attempt=a{uuid.uuid4().hex[:12]}"
        )
        log.debug("stored %s", self.batch_folder(label))

    def read_folders(self, folders: Sequence[str]) -> DataFrame:
        """Read the given directories of the table, with each row's label in the ``batch`` column."""
        if not folders:
            return create_local_dataframe(self.spark, [], self._schema)
        reader = self.spark.read.schema(self._schema).option("basePath", self.path)
        return reader.parquet(*folders).select(*self._schema.names)

    def read_labelled(self, labels: Iterable[object] | None = None) -> DataFrame:
        """Read the batches for ``labels`` (default: all), with each row's label in the ``batch`` column."""
        attempts = map(
            self.finished_attempt, self.labels() if labels is None else labels
        )
        return self.read_folders([folder for folder in attempts if folder])

    def read(self, labels: Iterable[object] | None = None) -> DataFrame:
        return self.read_labelled(labels).drop("batch")

    def read_last(self, before: int | None = None) -> DataFrame:
        """Read the batch with the highest ID, or return an empty DataFrame if there are no batches."""
        return self.read(self.batches(before)[-1:])


class DatedAppendTable(AppendTable):
    """An append table for batches arriving every few seconds, partitioned by UTC write date as ``written=<day>``.

    This allows a day to be read or archived without listing the other partitions.
    """

    def batch_folder(self, label: object) -> str:
        """Return a glob pattern, since a replayed batch may have been written on an earlier day."""
        return f"{self.path}/written=*/batch={label}"

    def _new_folder(self, label: object) -> str:
        return f"{self.path}/written={_today()}/batch={label}"

    def _attempts(self, day_folder: str) -> list[str]:
        success_markers = storage.glob(
            self.spark, f"{day_folder}/batch=*/attempt=*/_SUCCESS"
        )
        return [marker.removesuffix("/_SUCCESS") for marker in success_markers]

    def read_day(self, day: str) -> DataFrame:
        return self.read_folders(self._attempts(f"{self.path}/written={day}"))

    def read_last(self, before: int | None = None) -> DataFrame:
        for day_folder in reversed(storage.glob(self.spark, f"{self.path}/written=*")):
            attempts = {
                int(_parse_batch_label(attempt)): attempt
                for attempt in self._attempts(day_folder)
            }
            if batches := [
                batch for batch in attempts if before is None or batch < before
            ]:
                return self.read_folders([attempts[max(batches)]]).drop("batch")
        return self.read([])

"""Existing target tables. Result columns are mapped by position, and the target schema is never altered."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    FractionalType,
    NumericType,
    StringType,
    StructType,
)

from topupflow import storage
from topupflow.operators.joins import null_safe_join
from topupflow.sinks.jdbc import JdbcDatabase
from topupflow.sinks.keyed import SnapshotTable
from topupflow.sinks.tables import AppendTable


class TargetMismatchError(ValueError):
    """Raised when a target is missing or its schema is incompatible with the result."""


def _is_compatible_type(target_type: DataType, source_type: DataType) -> bool:
    base_type = next(
        candidate
        for candidate in (StringType, FractionalType, NumericType)
        if isinstance(source_type, candidate)
    )
    return isinstance(target_type, base_type)


class Target(ABC):
    """A target table at ``location``. Result columns map to ``columns`` by position; the first is the key."""

    def __init__(self, spark: SparkSession, location: str, columns: Sequence[str]):
        self.spark = spark
        self.location = location
        self.columns = list(columns)

    @property
    @abstractmethod
    def schema(self) -> StructType:
        """The schema of the target table."""

    @abstractmethod
    def append(self, df: DataFrame, batch_label: str) -> None:
        """Append rows idempotently, skipping the write if ``batch_label`` was already appended."""

    @abstractmethod
    def replace(self, df: DataFrame) -> None:
        """Upsert rows by exact key match, leaving all other rows unchanged."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read all rows of the table."""

    def check(self, result_ddl: str) -> None:
        target_schema = self.schema
        result_schema = StructType.fromDDL(result_ddl)
        if sorted(target_schema.names) != sorted(self.columns) or len(
            self.columns
        ) != len(result_schema):
            raise TargetMismatchError(
                f"{self.location} has {target_schema.names}, but {self.columns} should take {result_schema.names}"
            )
        for name, field in zip(self.columns, result_schema):
            if not _is_compatible_type(target_schema[name].dataType, field.dataType):
                raise TargetMismatchError(
                    f"column {name} of {self.location} cannot hold {field.simpleString()}"
                )

    def _laid_out(self, df: DataFrame) -> DataFrame:
        return df.toDF(*self.columns).select(
            *(F.col(field.name).cast(field.dataType) for field in self.schema)
        )


class JdbcTarget(Target):
    """A relational database table accessed over JDBC."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        columns: Sequence[str],
        database: JdbcDatabase,
    ):
        super().__init__(spark, location, columns)
        self._database = database

    @cached_property
    def schema(self) -> StructType:
        return self.read().schema

    def append(self, df: DataFrame, batch_label: str) -> None:
        self._database.append_rows(self._laid_out(df), self.location, batch_label)

    def replace(self, df: DataFrame) -> None:
        self._database.replace_rows(self._laid_out(df), self.location, self.columns[0])

    def read(self) -> DataFrame:
        return self._database.read(self.spark, self.location)


class ParquetTarget(Target):
    """A directory of Parquet files. The original files are never modified.

    Appends go to a ``batch=<batch_label>`` subdirectory. Upserts write a new version of the whole
    table to ``snapshots``, so do not mix ``append`` and ``replace`` on the same target.
    """

    @cached_property
    def _original(self) -> DataFrame:
        if not (files := storage.glob(self.spark, f"{self.location}/*.parquet")):
            raise TargetMismatchError(f"there is no table at {self.location}")
        return self.spark.read.parquet(*files)

    @cached_property
    def schema(self) -> StructType:
        return self._original.schema

    @cached_property
    def _appended(self) -> AppendTable:
        return AppendTable(self.spark, self.location, self.schema.toDDL(), "string")

    @cached_property
    def _versions(self) -> SnapshotTable:
        return SnapshotTable(self.spark, self.location, self.schema.toDDL())

    def append(self, df: DataFrame, batch_label: str) -> None:
        self._appended.append(self._laid_out(df), batch_label)

    def replace(self, df: DataFrame) -> None:
        updates_df = self._laid_out(df)
        unchanged_df = null_safe_join(
            self.read(),
            updates_df.select(self.columns[0]),
            self.columns[:1],
            "left_anti",
        )
        self._versions.replace(
            unchanged_df.unionByName(updates_df).hint("rebalance"),
            self._versions.next_batch(),
        )

    def read(self) -> DataFrame:
        return (
            self._versions.read()
            if self._versions.next_batch()
            else self._original.union(self._appended.read())
        )

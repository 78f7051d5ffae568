"""Resolve command-line arguments into job inputs and outputs."""

import argparse
import tomllib
from datetime import date
from functools import cached_property, partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from topupflow.batch.dictionary import open_dictionary
from topupflow.operators.provinces import load_dictionary
from topupflow.operators.reuse import create_local_dataframe
from topupflow.publishing.targets import JdbcTarget, ParquetTarget, Target
from topupflow.sinks.databases import Database, open_database
from topupflow.sinks.jdbc import JdbcDatabase
from topupflow.sinks.tables import new_run_id
from topupflow.sources.tables import SCHEMAS, DataFolder
from topupflow.sources.text_files import read_dictionary_file, read_log_folder
from topupflow.sources.topic import KafkaTopic, ParquetTopic, Topic, target_batch_bytes


def _read_toml(path: str) -> dict:
    return tomllib.loads(Path(path).read_text("utf-8"))


class Options:
    """Parsed command-line arguments with lazily opened inputs."""

    def __init__(self, spark: SparkSession, args: argparse.Namespace):
        self.spark = spark
        self.args = args
        self.output = args.output

    def required(self, name: str):
        value = getattr(self.args, name)
        if value is None:
            raise SystemExit(f"this job needs --{name}")
        return value

    @cached_property
    def run_id(self) -> str:
        """The supplied or generated run ID, printed so that a failed run can be retried with the same ID."""
        run_id = self.args.run_id or new_run_id()
        print(f"run id: {run_id}")
        return run_id

    @cached_property
    def data(self) -> DataFolder:
        return DataFolder(self.spark, self.required("data"))

    @property
    def topic(self) -> Topic:
        if self.args.kafka:
            settings = (
                _read_toml(self.args.topic_settings) if self.args.topic_settings else {}
            )
            return KafkaTopic(
                self.args.kafka,
                self.args.source,
                self.required("shards"),
                self.args.group,
                settings,
            )
        return ParquetTopic(
            self.args.source,
            self.args.files_per_delivery,
            target_batch_bytes(self.spark),
        )

    @property
    def log_lines(self) -> DataFrame:
        """Log lines from ``--logs`` if set, otherwise from the data folder's log table."""
        return (
            read_log_folder(self.spark, self.args.logs)
            if self.args.logs
            else self.data.log_lines
        )

    @property
    def dictionary_lines(self) -> DataFrame:
        return read_dictionary_file(self.spark, self.required("dictionary"))

    @property
    def dictionary(self) -> DataFrame:
        """Province dictionary entries from ``--dictionary`` if set, otherwise from the data folder."""
        return (
            load_dictionary(self.dictionary_lines)
            if self.args.dictionary
            else self.data.dictionary
        )

    @property
    def cutoff_day(self) -> date:
        return self.required("cutoff").date()

    @property
    def database(self) -> Database | None:
        return (
            open_database(**_read_toml(self.args.database))
            if self.args.database
            else None
        )

    @property
    def targets(self) -> dict[str, Target]:
        """Existing target tables keyed by result name: JDBC tables if ``--database`` is set, otherwise Parquet."""
        database = self.database
        if database and not isinstance(database, JdbcDatabase):
            raise SystemExit(
                "--targets names Parquet folders or the tables of a JDBC database"
            )
        make_target = (
            partial(JdbcTarget, database=database) if database else ParquetTarget
        )
        return {
            name: make_target(self.spark, **config)
            for name, config in _read_toml(self.required("targets")).items()
        }

    def open_dictionary(self) -> DataFrame:
        """The dictionary file's entries for a streaming job, with its rejected lines stored under the output."""
        return open_dictionary(self.dictionary_lines, self.output)


class _EmptyDataSource(DataFolder):
    def table(self, name: str) -> DataFrame:
        return create_local_dataframe(self.spark, [], SCHEMAS[name])


class ReadOnlyOptions(Options):
    """Options for reading a job's stored result. Inputs are empty and nothing is written."""

    database = None

    @property
    def targets(self) -> dict[str, Target]:
        return {}

    @cached_property
    def data(self) -> DataFolder:
        return _EmptyDataSource(self.spark, "")

    @property
    def dictionary_lines(self) -> DataFrame:
        return self.data.table("province_lines")

    def open_dictionary(self) -> DataFrame:
        return self.data.dictionary

"""Read logs and the province dictionary from text files, and export their source tables as text."""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topupflow import storage
from topupflow.functions import stamps
from topupflow.operators.parallel import run_concurrently, repartition_if_needed


class LogInputs(NamedTuple):
    log_folder: str
    dictionary_file: str


def read_log_folder(
    spark: SparkSession, folder: str, full_paths: bool = False
) -> DataFrame:
    """Read all lines, including blank ones, of the JSON text files under ``folder`` into the ``log_lines`` schema.

    ``line_id`` is unique within a single read, and ``landed_at`` is the file's modification time in UTC.
    Set ``full_paths`` to distinguish files with the same name in different directories.
    """
    lines_df = spark.read.text(folder, lineSep="\n", recursiveFileLookup=True).select(
        F.monotonically_increasing_id().alias("line_id"),
        F.col("_metadata.file_path" if full_paths else "_metadata.file_name").alias(
            "file_name"
        ),
        stamps.to_utc_ntz(F.col("_metadata.file_modification_time")).alias("landed_at"),
        F.col("value").alias("line"),
    )
    return repartition_if_needed(lines_df, "line_id")


def read_dictionary_file(spark: SparkSession, path: str) -> DataFrame:
    """Read the province dictionary, a single small text file, into ``line_no`` (one-based) and ``line`` columns."""
    lines = F.split(F.regexp_replace("value", r"\r?\n\z", ""), r"\r?\n")
    numbered_df = spark.read.text(path, wholetext=True).select(
        F.posexplode(lines).alias("index", "line")
    )
    return numbered_df.select(
        (F.col("index") + 1).cast("bigint").alias("line_no"), "line"
    )


def export_log_folder(log_lines: DataFrame, folder: str) -> None:
    """Write log lines as text files, split by size so that no single large file slows down reads."""
    repartition_if_needed(log_lines, "line_id").select("line").write.text(folder)


def export_dictionary_file(province_lines: DataFrame, folder: str) -> None:
    """Write the dictionary lines to a single text file in ``folder``, ordered by line number."""
    province_lines.coalesce(1).sortWithinPartitions("line_no").select(
        "line"
    ).write.text(folder)


@contextmanager
def exported_inputs(
    log_lines: DataFrame, province_lines: DataFrame
) -> Iterator[LogInputs]:
    """Export both tables as temporary input files for the log reports, and delete the files on exit."""
    spark = log_lines.sparkSession
    with storage.temporary_folder(spark, "log-inputs") as folder:
        inputs = LogInputs(f"{folder}/logs", f"{folder}/dictionary")
        run_concurrently(
            spark,
            lambda: export_log_folder(log_lines, inputs.log_folder),
            lambda: export_dictionary_file(province_lines, inputs.dictionary_file),
        )
        yield inputs

"""Jobs that store the province dictionary and its history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topupflow.operators import provinces
from topupflow.sinks.keyed import KeyedTable, SnapshotTable
from topupflow.sinks.tables import AppendTable, new_run_id
from topupflow.sources.text_files import read_dictionary_file


def set_rejected_lines_aside(lines: DataFrame, output: str, run_id: str) -> None:
    """Store the dictionary lines that are no entries in ``<output>/dictionary_rejects``."""
    rejects_table = AppendTable(
        lines.sparkSession,
        f"{output}/dictionary_rejects",
        "line_no bigint, line string",
        "string",
    )
    rejects_table.append(
        provinces.parse_entries(lines).filter(F.col("code").isNull()), run_id
    )


def open_dictionary(lines: DataFrame, output: str) -> DataFrame:
    """Load the dictionary for the lifetime of a streaming job, setting its rejected lines aside."""
    set_rejected_lines_aside(lines, output, new_run_id())
    return provinces.load_dictionary(lines)


def publish_dictionary(
    spark: SparkSession, dictionary_file: str, output: str
) -> DataFrame:
    """Store the file's active entries as the next version of a table keyed by code.

    Returns every line's ``line_no``, ``code``, ``name`` and ``status``.
    """
    lines = provinces.classify_lines(read_dictionary_file(spark, dictionary_file))
    entries_table = get_active_entries_table(spark, output)
    entries_table.replace(
        lines.filter(F.col("status") == "active"), entries_table.next_batch()
    )
    return lines.select("line_no", "code", "name", "status")


def get_active_entries_table(spark: SparkSession, output: str) -> SnapshotTable:
    """Return the table that ``publish_dictionary`` maintains under ``output``."""
    return SnapshotTable(spark, f"{output}/provinces", "code string, name string")


class DictionaryHistory:
    """Effective-dated name history for each province code (SCD Type 2).

    No-op updates are stored too, because a backdated update can precede one and turn it into
    a real change.
    """

    def __init__(self, spark: SparkSession, output: str):
        schema = "code string, name string, effective_at timestamp_ntz, filed_as bigint"
        self._changes = KeyedTable(
            spark, f"{output}/name_changes", schema, provinces.winning_changes
        )

    def begin_with(self, lines: DataFrame) -> None:
        """Seed the history with the initial names from the dictionary file. Subsequent calls are no-ops."""
        self._changes.merge(
            provinces.winning_changes(provinces.initial_changes(lines)), 0
        )

    def merge(self, updates: DataFrame) -> None:
        """Upsert name changes, tolerating out-of-order and duplicate delivery."""
        batch = max(self._changes.next_batch(), 1)
        self._changes.merge(
            provinces.winning_changes(provinces.changes_from_updates(updates)), batch
        )

    def read(self) -> DataFrame:
        return provinces.build_validity_periods(self._changes.read())

"""Validation and compaction jobs that convert raw log lines into tables.

Each job writes its two tables in a single pass, as the ``verdict=`` partitions of one run. The lines
are parsed once, nothing is cached, and both tables are published atomically. Rerunning the same id
completes a failed run and leaves a successful one unchanged.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topupflow.functions import checks, stamps
from topupflow.operators.records import FIELD_COLUMNS, validate_records
from topupflow.sinks.tables import AppendTable, validate_run_id

UNKNOWN_DAY = "unknown"


class RowCountMismatchError(RuntimeError):
    """Raised when the accepted and quarantined row counts do not sum to the input row count."""


class ValidationResult(NamedTuple):
    accepted: DataFrame
    quarantine: DataFrame


def _write_valid_and_rejected(
    validated_df: DataFrame, output: str, run_id: str, *partition_columns: str
) -> ValidationResult:
    """Write accepted lines as parsed fields and rejected lines as raw text."""
    validate_run_id(run_id)
    is_rejected = F.col("reason").isNotNull()
    output_df = validated_df.select(
        "line_id",
        "file_name",
        *(F.when(~is_rejected, F.col(name)).alias(name) for name in FIELD_COLUMNS),
        "reason",
        F.when(is_rejected, F.col("line")).alias("line"),
        F.when(is_rejected, "quarantined").otherwise("accepted").alias("verdict"),
        *partition_columns,
    )
    table = AppendTable(
        output_df.sparkSession, output, output_df.schema.toNullable().toDDL(), "string"
    )
    partition_by = ["verdict", *partition_columns]
    table.append(
        output_df.hint("rebalance", *partition_by) if partition_columns else output_df,
        run_id,
        partition_by=partition_by,
    )
    stored_df = table.read([run_id])
    return ValidationResult(
        stored_df.filter(F.col("verdict") == "accepted").select(
            "line_id", "file_name", *FIELD_COLUMNS, *partition_columns
        ),
        stored_df.filter(F.col("verdict") == "quarantined").select(
            "line_id", "file_name", "reason", "line"
        ),
    )


def validate_logs(
    lines: DataFrame, output: str, run_id: str, strict: bool = False
) -> ValidationResult:
    """Split lines into accepted and quarantined tables using the log reports' validation rules.

    In strict mode the first rejected line fails the job and neither table is published.
    """
    validated_df = validate_records(lines, "line", checks.countable_fault())
    if strict:
        error_message = F.format_string(
            "rejected line %s of %s: %s", "line_id", "file_name", "reason"
        )
        validated_df = validated_df.withColumn(
            "reason",
            F.assert_true(F.col("reason").isNull(), error_message).cast("string"),
        )
    return _write_valid_and_rejected(validated_df, output, run_id)


def compact_logs(lines: DataFrame, output: str, run_id: str) -> ValidationResult:
    """Compact well-formed lines into a few columnar files per order day, and reconcile input and output row counts."""
    day = F.when(checks.has_start(), stamps.period_key(stamps.DAY)).otherwise(
        UNKNOWN_DAY
    )
    result = _write_valid_and_rejected(
        validate_records(lines, "line", F.lit(None)).withColumn("day", day),
        output,
        run_id,
        "day",
    )
    output_count = (
        result.accepted.select("line_id")
        .union(result.quarantine.select("line_id"))
        .count()
    )
    input_count = lines.count()
    if output_count != input_count:
        raise RowCountMismatchError(
            f"{input_count} lines were read but {output_count} are stored in {output}"
        )
    return result


def build_daily_inventory(compacted_df: DataFrame) -> DataFrame:
    """Count records, notifications and source files per day in a compacted table."""
    per_file_counts = compacted_df.groupBy("day", "file_name").agg(
        F.count("*").alias("records"),
        F.count_if(checks.is_notification()).alias("notifications"),
    )
    return per_file_counts.groupBy("day").agg(
        F.sum("records").alias("records"),
        F.sum("notifications").alias("notifications"),
        F.count("*").alias("source_files"),
    )

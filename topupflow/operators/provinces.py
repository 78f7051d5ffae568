"""Parse the province dictionary, look up names by code, and track name changes over time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topupflow.functions import stamps
from topupflow.operators.reuse import materialize_lookup


def parse_entries(lines: DataFrame) -> DataFrame:
    """Parse ``line`` into ``code`` and ``name``; both are null if the line is not a valid entry.

    The delimiter is a single whitespace character, so two consecutive spaces produce an empty field.
    """
    fields = F.split(F.regexp_replace("line", r"\s+\z", ""), r"\s")
    name = F.get(fields, 1)
    return lines.withColumns(
        {"code": F.when(name.isNotNull(), F.get(fields, 0)), "name": name}
    )


def classify_lines(lines: DataFrame) -> DataFrame:
    """Parse each line and add its ``status``: ``active``, ``overridden`` by a later line, or ``rejected``."""
    entries = parse_entries(lines)
    last_lines = (
        entries.groupBy("code")
        .agg(F.max("line_no").alias("line_no"), F.lit(True).alias("last"))
        .drop("code")
    )
    status = (
        F.when(F.col("code").isNull(), "rejected")
        .when(F.col("last").isNull(), "overridden")
        .otherwise("active")
    )
    return (
        entries.join(last_lines, "line_no", "left")
        .withColumn("status", status)
        .drop("last")
    )


def load_dictionary(lines: DataFrame) -> DataFrame:
    """Build a ``code, name`` lookup table from the last entry for each code."""
    entries = parse_entries(lines).filter(F.col("code").isNotNull())
    return materialize_lookup(
        entries.groupBy("code").agg(F.max_by("name", "line_no").alias("name"))
    )


def with_province(records: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Add ``province`` by looking up ``province_code`` in the dictionary, falling back to the code itself."""
    joined = records.join(dictionary, F.col("province_code") == F.col("code"), "left")
    return joined.withColumn("province", F.coalesce("name", "province_code")).drop(
        "code", "name"
    )


def initial_changes(lines: DataFrame) -> DataFrame:
    """Convert the dictionary file to change records that apply from the beginning (null ``effective_at``)."""
    entries = parse_entries(lines).filter(F.col("code").isNotNull())
    return entries.select(
        "code",
        "name",
        F.lit(None).cast("timestamp_ntz").alias("effective_at"),
        F.col("line_no").alias("filed_as"),
    )


def changes_from_updates(updates: DataFrame) -> DataFrame:
    """Dictionary updates as name changes, without their rejected lines."""
    entries = parse_entries(updates).filter(F.col("code").isNotNull())
    return entries.select(
        "code", "name", "effective_at", F.col("update_no").alias("filed_as")
    )


def winning_changes(changes: DataFrame) -> DataFrame:
    """Deduplicate changes by ``code`` and ``effective_at``, keeping the highest sequence number (``filed_as``)."""
    return changes.groupBy("code", "effective_at").agg(
        F.max_by("name", "filed_as").alias("name"), F.max("filed_as").alias("filed_as")
    )


def build_validity_periods(changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: one row per code and continuous period with the same name. Open bounds are null."""
    window = Window.partitionBy("code").orderBy("effective_at")
    renames = (
        winning_changes(changes)
        .withColumn("earlier_name", F.lag("name").over(window))
        .filter(~F.col("name").eqNullSafe(F.col("earlier_name")))
    )
    return renames.select(
        "code",
        F.row_number().over(window).alias("version"),
        "name",
        F.col("effective_at").alias("valid_from"),
        F.lead("effective_at").over(window).alias("valid_to"),
    )


def load_dated_dictionary(lines: DataFrame, updates: DataFrame) -> DataFrame:
    """Build a lookup table of names and their validity periods for ``with_province_at_start``."""
    periods = build_validity_periods(
        initial_changes(lines).unionByName(changes_from_updates(updates))
    )
    return materialize_lookup(
        periods.select(
            "code",
            "name",
            stamps.epoch_micros(F.col("valid_from")).alias("from_us"),
            stamps.epoch_micros(F.col("valid_to")).alias("to_us"),
        )
    )


def with_province_at_start(
    notifications: DataFrame, dated_dictionary: DataFrame
) -> DataFrame:
    """Add ``province`` with a point-in-time join on the order's start time, falling back to the code itself."""
    start_us = F.col("start_ms") * 1000
    join_condition = (
        (F.col("province_code") == F.col("code"))
        & (F.col("from_us").isNull() | (F.col("from_us") <= start_us))
        & (F.col("to_us").isNull() | (start_us < F.col("to_us")))
    )
    joined = notifications.join(dated_dictionary, join_condition, "left")
    return joined.withColumn("province", F.coalesce("name", "province_code")).drop(
        *dated_dictionary.columns
    )

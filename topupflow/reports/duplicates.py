"""Duplicate notifications and log files, and their impact on reported metrics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topupflow.functions import checks, stamps
from topupflow.functions.money import money_sum
from topupflow.operators.ordered import integer_block, running_sums
from topupflow.operators.orders import group_by_order, deduplicate_records
from topupflow.operators.reuse import materialize_lookup, materialize


def daily_overcount(notifications: DataFrame) -> DataFrame:
    """Compare the reported daily notification count and amount with the totals deduplicated by order."""
    records = deduplicate_records(notifications, "end_ms", "amount")
    reported_amount = F.col("amount") * F.col("copies")
    orders = group_by_order(records).agg(
        F.sum("copies").alias("notifications"),
        F.count("*").alias("record_ids"),
        money_sum(reported_amount).alias("reported_amount"),
        F.max(F.struct("end_ms", "record_id", "amount"))["amount"].alias(
            "settled_amount"
        ),
    )
    return orders.groupBy(stamps.period_key(stamps.DAY).alias("day")).agg(
        F.sum("notifications").alias("notifications"),
        F.sum(F.col("notifications") - F.col("record_ids")).alias("loader_repeats"),
        F.count("*").alias("orders"),
        money_sum("reported_amount").alias("reported_amount"),
        money_sum("settled_amount").alias("settled_amount"),
    )


def _has_multiple_values(column: str) -> Column:
    """Build an aggregate that is true if a column has multiple distinct values, counting null as a value."""
    return F.min(F.struct(column)) != F.max(F.struct(column))


def find_conflicting_orders(notifications: DataFrame) -> DataFrame:
    """Find orders whose notifications have conflicting outcomes, fees or province codes."""
    records = deduplicate_records(
        notifications, "end_ms", "bussiness_rst", "success", "fee", "province_code"
    )
    sortable_result = F.struct("end_ms", "record_id", "bussiness_rst")
    orders = group_by_order(records).agg(
        F.count("*").alias("notifications"),
        _has_multiple_values("success").alias("outcome_differs"),
        _has_multiple_values("fee").alias("fee_differs"),
        _has_multiple_values("province_code").alias("code_differs"),
        F.min(sortable_result)["bussiness_rst"].alias("first_result"),
        F.max(sortable_result)["bussiness_rst"].alias("last_result"),
        F.min("fee").alias("min_fee"),
        F.max("fee").alias("max_fee"),
    )
    return orders.filter("outcome_differs OR fee_differs OR code_differs").drop(
        "start_ms"
    )


def find_frequent_ids(history: DataFrame, share: float = 0.001) -> DataFrame:
    """Find request ids that account for more than ``share`` of all notifications, with exact counts.

    The first pass builds one Misra-Gries summary of ``2 / share`` counters per core, which has no false
    negatives. The second pass counts only those candidates, so the remaining ids are never shuffled.
    """
    ids = history.filter(
        checks.is_notification() & F.col("request_id").isNotNull()
    ).select("request_id")
    num_cores = history.sparkSession.sparkContext.defaultParallelism
    summary = ids.coalesce(num_cores).stat.freqItems(["request_id"], share / 2)
    candidates = materialize_lookup(
        summary.select(F.explode("request_id_freqItems").alias("candidate"))
    )
    counts = materialize_lookup(
        ids.join(candidates, F.col("request_id") == F.col("candidate"), "left")
        .groupBy(F.col("candidate").alias("request_id"))
        .agg(F.count("*").alias("notifications"))
    )
    return counts.withColumn(
        "total", counts.agg(F.sum("notifications")).scalar()
    ).filter(
        F.col("request_id").isNotNull()
        & (F.col("notifications") > share * F.col("total"))
    )


def _prefix_digests(lines: DataFrame) -> DataFrame:
    """Compute each line's ``position`` in its file and a 128-bit digest of the file prefix ending at that line.

    The digest is a running sum of hashes of position and text, so a large file can be hashed in parallel.
    """
    parts = ("digest_a", "digest_b")
    hashed = materialize(
        lines.select(
            "file_name",
            "line_id",
            *(F.xxhash64(F.lit(p), "line").alias(p) for p in parts)
        )
    )
    window_args = {
        "group": ["file_name"],
        "order": ["line_id"],
        "block": integer_block("line_id"),
    }
    numbered = running_sums(hashed, **window_args, sums={"position": F.lit(1)})
    hash_terms = {
        part: F.xxhash64("position", part).cast("decimal(20, 0)") for part in parts
    }
    return running_sums(numbered, **window_args, sums=hash_terms).select(
        "file_name", "position", F.struct("position", *parts).alias("digest")
    )


def find_resent_files(log_lines: DataFrame) -> DataFrame:
    """Classify each log file as an original, or as a full or truncated copy of an earlier file.

    ``source_file`` is the first earlier file that starts with the copy's entire content. Only files that
    share their first line with another file get prefix digests. Matching by digest means that a file
    resent many times costs one row per copy rather than one per pair.
    """
    files = materialize(
        log_lines.groupBy("file_name").agg(
            F.count("*").alias("line_count"),
            stamps.epoch_micros(F.min("landed_at")).alias("landed"),
            F.min_by(F.xxhash64("line"), "line_id").alias("opening"),
        )
    )
    duplicate_first_lines = files.groupBy("opening").count().filter(F.col("count") > 1)
    candidates = materialize(files.join(duplicate_first_lines, "opening", "left_semi"))
    prefixes = _prefix_digests(
        log_lines.join(candidates, "file_name", "left_semi")
    ).join(candidates, "file_name")
    file_lengths = candidates.select(F.col("line_count").alias("position"))
    prefixes = materialize(prefixes.join(file_lengths, "position", "left_semi"))
    first_seen = prefixes.groupBy("digest").agg(
        F.min(F.struct("landed", "file_name", "line_count")).alias("source")
    )
    sources = (
        prefixes.filter(F.col("position") == F.col("line_count"))
        .join(first_seen, "digest")
        .filter(F.col("source.file_name") != F.col("file_name"))
        .select("file_name", "source")
    )
    status = (
        F.when(F.col("source").isNull(), "original")
        .when(F.col("source.line_count") == F.col("line_count"), "copy")
        .otherwise("cut_copy")
    )
    return files.join(sources, "file_name", "left").select(
        "file_name",
        "line_count",
        status.alias("status"),
        F.col("source.file_name").alias("source_file"),
    )


def drop_resent_files(log_lines: DataFrame) -> DataFrame:
    """Keep only the lines from files that ``find_resent_files`` classifies as originals."""
    resent = (
        find_resent_files(log_lines)
        .filter(F.col("status") != "original")
        .select("file_name")
    )
    return log_lines.join(materialize_lookup(resent), "file_name", "left_anti")
